"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantcut.llm.work import written


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to one node that stands for its component.

    ``links`` has two integer columns ``a`` and ``b``.  In each round every
    node picks the lowest-ranked node among itself and its neighbours and the
    graph shrinks to the picked nodes.  The first round ranks by value, which
    resolves stars at once; later rounds rank by a new hash each, so chains
    lose a constant share of their nodes per round.  All rounds are joins and
    aggregations that are combined before the shuffle.

    Returns ``node``, ``root``.  Null links and links of a node with itself
    count for nothing.
    """
    links = written(_distinct_links(links), "links")
    picks: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(picks)
        rank = (lambda node: F.col(node)) if turn == 0 else (lambda node: F.xxhash64(node, F.lit(turn)))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", rank("b")).alias("other"))
        pick = written(
            lowest.select("node", F.when(rank("other") < rank("node"), F.col("other")).otherwise(F.col("node")).alias("pick")),
            "picks",
        )
        picks.append(pick)
        to = [pick.select(F.col("node").alias(side), F.col("pick").alias(f"{side}_pick")) for side in ("a", "b")]
        moved = links.join(to[0], "a").join(to[1], "b").select(F.col("a_pick").alias("a"), F.col("b_pick").alias("b"))
        links = written(_distinct_links(moved), "links")
    if not picks:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = picks.pop().withColumnRenamed("pick", "root")
    while picks:
        later = roots.select(F.col("node").alias("pick"), "root")
        roots = picks.pop().join(later, "pick", "left").select("node", F.coalesce("root", "pick").alias("root"))
    return roots


def _distinct_links(links: DataFrame) -> DataFrame:
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return links.where(F.col("a") != F.col("b")).select(*ends).distinct()
