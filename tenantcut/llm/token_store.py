"""Token files: Parquet lists of token ids in document order, for selective reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantcut.llm.segments import token_ids
from tenantcut.llm.work import small

#: Parquet settings of a token file.  Token ids repeat, so a dictionary stores
#: them in two bytes or fewer; identifiers and positions ascend, so they are
#: stored as differences.  Row groups and pages are small enough that the page
#: index leads a reader to a few documents without reading the rest.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and write the ids to a new folder in ascending order of identifier.

    Columns of the files: ``doc_id``, ``tokens`` (the ids and ``end_id``),
    ``n_tokens``, ``part`` and ``part_start`` (ids before the document in its
    part).  Null text is written as the end id alone, null identifiers come
    first, and rows that repeat an identifier follow each other by text.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = named.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = token_ids(ordered, "text", tokenizer_file, end_id)
    encoded.withColumn("n_tokens", F.size("tokens").cast("long")).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens`` of a token folder.

    Selecting only some columns or a range of ``doc_id`` reads only their pages.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    start = (F.col("offset") + F.col("part_start")).alias("start")
    return rows.join(small(parts), "part").select("doc_id", start, "n_tokens", "tokens")
