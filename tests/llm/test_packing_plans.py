"""Packing plans, toxic segments and source weights against direct calculations.  All values are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantcut.llm.mixing import mix
from tenantcut.llm.packing import LengthSums, plan_patterns, spread
from tenantcut.llm.toxicity import maximal_segments


def test_exact_complements_are_found_whenever_there_are_any():
    rng = np.random.default_rng(3)
    for _ in range(150):
        counts = rng.integers(0, 4, 14) * (rng.random(14) < 0.5)
        counts[0] = 0
        left, pieces = LengthSums(counts), [n for n in range(14) for _ in range(min(counts[n], 3))]
        for total, most in itertools.product(range(1, 14), (1, 2, 3)):
            possible = any(sum(x) == total for size in range(1, most + 1) for x in itertools.combinations(pieces, size))
            found = left.exactly(total, most)
            assert (found is not None) == possible
            assert found is None or sum(found) == total and all(counts[n] >= times for n, times in Counter(found).items())
        assert left.counts.tolist() == counts.tolist()


def test_plans_come_close_to_the_fewest_sequences():
    def fewest(pieces: tuple[int, ...], open_gaps: tuple[int, ...]) -> int:
        """Try every place of every piece."""
        if not pieces:
            return len(open_gaps)
        longest, rest = pieces[0], pieces[1:]
        options = [(*open_gaps[:i], gap - longest, *open_gaps[i + 1 :]) for i, gap in enumerate(open_gaps) if gap >= longest]
        return min(fewest(rest, gaps) for gaps in {tuple(sorted(x)) for x in [*options, (*open_gaps, 10 - longest)]})

    rng, more = random.Random(4), 0
    for _ in range(60):
        pieces = tuple(sorted((rng.randint(1, 10) for _ in range(7)), reverse=True))
        planned = sum(times for _, times in plan_patterns(np.bincount(pieces, minlength=11), 10))
        more += planned - fewest(pieces, ())
        assert planned - fewest(pieces, ()) in (0, 1)
    assert more <= 3


@pytest.mark.parametrize("total", [1, 2, 3, 10, 1000, 4181])
def test_every_run_of_sequences_is_dealt_out_evenly(total):
    order = spread(np.arange(total), total)
    assert sorted(order.tolist()) == list(range(total))
    if total >= 1000:
        gaps = np.diff(np.sort(order[: total // 10]))
        assert gaps.max() <= 30


def test_spread_does_not_overflow():
    total = (1 << 40) + 15
    numbers = np.array([0, 1, total // 2, total - 1])
    stride = int(spread(np.array([1]), total)[0])
    assert spread(numbers, total).tolist() == [int(n) * stride % total for n in numbers]


def best_segments(weights: list[float], first: int = 0) -> list[tuple[int, int]]:
    """By definition: the best segment, then those of what lies before and behind it."""
    totals = [0.0, *itertools.accumulate(weights)]
    spans = [(totals[b] - totals[a], a, b) for a, b in itertools.combinations(range(len(totals)), 2)]
    score, a, b = max(spans, default=(0.0, 0, 0))
    if score <= 0:
        return []
    return [*best_segments(weights[:a], first), (first + a, first + b - 1), *best_segments(weights[b:], first + b)]


def test_all_maximal_segments_are_found():
    rng = random.Random(5)
    for _ in range(200):
        known = {i: rng.uniform(-2, 2) for i in range(40) if rng.random() < 0.6}
        found = maximal_segments(sorted(known.items()), 0.3)
        assert [x[:2] for x in found] == best_segments([known.get(i, -0.3) for i in range(40)])


SIZES = {"large": 8000, "middle": 2000, "small": 500}


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, name) for i, name in enumerate(name for name, n in SIZES.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, source string").cache()


def weights(exponent: float) -> dict[str, float]:
    raw = {name: n**exponent for name, n in SIZES.items()}
    return {name: x / sum(raw.values()) for name, x in raw.items()}


@pytest.mark.parametrize("budget", [None, 6000])
@pytest.mark.parametrize("target", ["repeats", "entropy"])
def test_sources_are_drawn_in_their_target_weights(sources, target, budget):
    if target == "repeats":
        exponent, options = 1 - math.log(4) / math.log(8000 / 500), {"max_repeats": 4}
    else:
        exponent = 0.4
        options = {"target_entropy": -sum(w * math.log(w) for w in weights(exponent).values())}
    drawn = mix(sources, F.lit(1), budget=budget, blocks=4, **options).groupBy("document.source", "block").count().collect()
    total = budget or 8000 / weights(exponent)["large"]
    for name, weight in weights(exponent).items():
        found = [r["count"] for r in drawn if r.source == name]
        assert sum(found) == pytest.approx(weight * total, rel=0.03)
        assert len(found) == 4 and found == pytest.approx([weight * total / 4] * 4, rel=0.15)
