"""Exact deduplication by content sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantcut.llm.work import folded

#: At most this many texts can be so frequent that their copies are dealt to several tasks.
HOT_TEXTS = 1024
#: Number of shares into which the copies of one such text are dealt.
HOT_SHARES = 1024
#: Characters of the text that lead the sort key, so that splitters stay short.
KEY_CHARS = 32


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Find the rows with equal text and mark the one that stays.

    Texts are equal when they are identical after lower-casing A-Z.  The rows
    are range-partitioned by their content with sampled splitters and sorted,
    which puts equal texts next to each other; neighbours are compared in full.
    The sort key begins with the text's first characters and its 64-bit hash,
    so splitters stay short however long the texts are.

    A text that holds more than 1/1024 of all rows would overload one task.
    Its rows are dealt to many sort ranges, and the row to keep comes from an
    aggregation that is combined before the shuffle.

    Returns one row per input row: ``document`` (the input row as a struct, so
    that no column can clash), ``keep_id`` (identifier of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).

    ``keep`` is "smallest" or "largest" identifier.  Null text equals empty
    text.  Null identifiers stay only where a group has no other; of repeated
    rows exactly one is kept.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    row_id, text = F.col("document")[id_col], F.coalesce(F.col("document")[text_col], F.lit(""))
    # Equal texts agree in any function of them; full lower case is the cheapest to sort by.
    lower = F.lower(text)
    rows = docs.select(F.struct("*").alias("document")).withColumn("code", F.xxhash64(lower))
    frequent = max(docs.count() // HOT_TEXTS, 64)
    counts = rows.groupBy("code").count().where(F.col("count") > frequent)
    hot = [r["code"] for r in counts.select("code").collect()]
    share = F.when(F.col("code").isin(hot), F.pmod(F.xxhash64(row_id), F.lit(HOT_SHARES))) if hot else F.lit(None)

    key = ["head", "code", "share"]
    ranges = rows.withColumns({"head": F.left(lower, F.lit(KEY_CHARS)), "share": share.cast("int")}).repartitionByRange(*key)
    equal = Window.partitionBy(*key, "content")
    order = row_id.asc_nulls_last() if keep == "smallest" else row_id.desc_nulls_last()
    marked = ranges.withColumn("content", folded(text)).select(
        "document",
        F.sha2("content", 256).alias("text_sha256"),
        best(row_id).over(equal).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
        F.row_number().over(equal.orderBy(order)).alias("place"),
    )
    if hot:
        groups = (
            rows.where(F.col("code").isin(hot))
            .groupBy(folded(text).alias("content"))
            .agg(best(row_id).alias("hot_keep"), F.count(F.lit(1)).alias("hot_size"))
            .select(F.sha2("content", 256).alias("text_sha256"), "hot_keep", "hot_size")
        )
        marked = marked.join(F.broadcast(groups), "text_sha256", "left").withColumns(
            {"keep_id": F.coalesce("hot_keep", "keep_id"), "group_size": F.coalesce("hot_size", "group_size")}
        )
    first = (F.col("place") == 1) & row_id.eqNullSafe(F.col("keep_id"))
    return marked.select("document", "keep_id", "group_size", first.alias("kept"), "text_sha256")
