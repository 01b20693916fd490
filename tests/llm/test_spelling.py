"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tenantcut.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_forms_and_neighbours_equal_all_pairs(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choices("abÀ𝒳", k=rng.randint(1, 6))): rng.choice([5, 6, 30, 200, 1000, 5000]) for _ in range(250)}
    counts |= {"a" * 60: 5, "a" * 61: 900, "alone": 7}  # runs of one letter; a word without neighbours
    expected = {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= 5 * n else None
        expected[word] = (form, n, len(near), counts.get(form))

    def root(word: str) -> str:
        return root(expected[word][0]) if expected[word][0] else word

    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in found} == expected
    assert all(r.root == root(r.word) for r in found)
    assert any(r.root != r.form for r in found if r.form)  # some forms lead on


def test_words_are_runs_of_letters(spark):
    texts = ["Straße Straße", "STRAßE,straße-Àlphabet", None, "", "short short", "x" * 5000 + " " + "x" * 5000]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    found = {r.word: r.n for r in count_words(docs, min_count=2).collect()}
    assert found == dict(Counter(["straße"] * 4 + ["x" * 5000] * 2))


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string, n long"), ratio=1)
