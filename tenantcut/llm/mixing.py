"""Mixing sources by temperature: flatter source shares within an entropy or repetition target."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantcut.llm.work import small, written

#: Lots into which the documents of a source are dealt; a lot is drawn as a whole.
LOTS = 256
#: Exponents tried together in one pass over the source totals.
TRIALS = 32


def solve_exponent(totals: DataFrame, target_entropy: float | None, max_repeats: float | None) -> float:
    """The largest (``target_entropy``) or smallest (``max_repeats``) exponent in 0..1 that meets the target.

    Weights are source shares raised to the exponent: 1 keeps the shares, 0
    makes all sources equal.  Both the entropy of the weights and the number of
    times the smallest source repeats fall as the exponent grows, so the
    interval is narrowed around the target, several cuts per pass.
    """
    top, lowest = totals.agg(F.max("tokens"), F.min("tokens")).first() or (None, None)
    if not top:
        return 1.0

    def measured(trials: list[float]) -> list[float]:
        if max_repeats is not None:
            return [(lowest / top) ** (x - 1) for x in trials]
        scaled = [F.pow(F.col("tokens") / F.lit(float(top)), F.lit(x)) for x in trials]
        sums = totals.agg(*[F.struct(F.sum(x), F.sum(x * F.log(x))) for x in scaled]).first()
        return [math.log(total) - logs / total for total, logs in sums]

    target = target_entropy if max_repeats is None else max_repeats
    if measured([1.0])[0] >= target:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(8):
        trials = [low + (high - low) * i / (TRIALS + 1) for i in range(1, TRIALS + 1)]
        above = sum(x > target for x in measured(trials))
        low, high = [low, *trials, high][above : above + 2]
    return low if max_repeats is None else high


def mix(
    docs: DataFrame,
    tokens: Column,
    source_col: str = "source",
    id_col: str = "doc_id",
    *,
    target_entropy: float | None = None,
    max_repeats: float | None = None,
    budget: int | None = None,
    blocks: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Draw documents so that every block of the result holds the sources in their target weights.

    Give one target: ``target_entropy`` (in nats) of the source weights, or
    ``max_repeats``, how often the smallest source may be read while the
    largest is read once.  Without a ``budget`` in tokens, the result is the
    smallest in which every document occurs at least once; a lower budget
    leaves documents out.

    Each source deals its documents into lots by hash.  Every epoch reads the
    lots in a new order until the source's budget is used up; of the last lot,
    only the documents up to the budget by hash order are drawn.  A lot's place
    in its source's budget decides the block, so no source, however large, is
    ordered in one task.

    Returns one row per draw: ``document`` (the input row as a struct),
    ``epoch`` (from 0), ``block`` and ``block_order`` (sort key in a block).
    A null source is a source of its own.  Documents count at least one token,
    and rows that repeat an identifier are drawn together.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")
    row_id = F.col("document")[id_col]
    lot = F.pmod(F.xxhash64(row_id, F.lit(seed)), F.lit(LOTS)).cast("int")
    rows = docs.select(F.struct("*").alias("document"), F.col(source_col).alias("source"), F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).alias("tokens"))
    rows = rows.withColumn("lot", lot)
    lots = written(rows.groupBy("source", "lot").agg(F.sum("tokens").alias("tokens")), "lots")
    totals = written(lots.groupBy("source").agg(F.sum("tokens").alias("tokens")), "totals")

    exponent = solve_exponent(totals, target_entropy, max_repeats)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    scale, all_weights = totals.agg(F.max(F.col("tokens") / weight), F.sum(weight)).first()
    if budget is not None:
        scale = budget / (all_weights or 1.0)
    quotas = totals.select(F.col("source").alias("of"), (weight * F.lit(scale or 0.0)).alias("quota"), F.col("tokens").alias("total"))

    # A source whose budget is its own size up to rounding is read exactly once.
    reads = F.col("quota") / F.col("total")
    epochs = F.greatest(F.ceil(reads - 1e-6), F.lit(1)).cast("int")
    passes = lots.join(quotas, F.col("source").eqNullSafe(F.col("of"))).withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
    in_order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("lot", "epoch", F.lit(seed)), "lot")
    start = F.col("epoch") * F.col("total") + F.sum("tokens").over(in_order) - F.col("tokens")
    share = F.when(reads >= F.col("epoch") + 1 - 1e-6, 1.0).otherwise((F.col("quota") - F.col("start")) / F.col("tokens"))
    draws = passes.withColumn("start", start).withColumn("share", share).where("share > 0")
    block = F.least(F.floor(F.col("start") / F.greatest("quota", F.col("start") + 1) * blocks), F.lit(blocks - 1))
    draws = draws.select(F.col("source").alias("of"), F.col("lot").alias("of_lot"), "epoch", block.cast("int").alias("block"), "share")

    drawn = rows.join(small(written(draws, "draws")), F.col("source").eqNullSafe(F.col("of")) & (F.col("lot") == F.col("of_lot")))
    order = F.xxhash64(row_id, "epoch", F.lit(seed + 1))
    within = F.pmod(order, F.lit(1 << 30)) < F.col("share") * F.lit(float(1 << 30))
    return drawn.where(within).select("document", "epoch", "block", order.alias("block_order"))
