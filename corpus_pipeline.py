"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the tables.  All but the last return the
columns of ``docs``.  :func:`run` writes every stage to the cluster's shared
folder and starts the next one from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantcut.llm import jobs
from tenantcut.llm.exact_dedup import mark_copies
from tenantcut.llm.mixing import mix
from tenantcut.llm.near_dedup import near_duplicates
from tenantcut.llm.work import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic; rows that repeat a doc_id are judged by each text."""
    whole = docs.select("*", F.col("text").alias("scored_text"))
    kept = jobs.toxic_passages(whole, spark, folder, "scored_text").where(F.col("score") < jobs.TOXIC)
    return kept.select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest doc_id of those with equal text."""
    return mark_copies(docs).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    # Rows that repeat a doc_id are told apart by text.
    row_id = F.struct("doc_id", F.xxhash64("text").alias("text_code"))
    groups = near_duplicates(docs.select(row_id.alias("row_id"), "text"), "row_id", shingle_words=3, max_distance=2)
    dropped = written(groups.where("id <> component_id").select("id.*"), "near-copies")
    return docs.withColumn("text_code", F.xxhash64("text")).join(dropped, ["doc_id", "text_code"], "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, so that large ones weigh less; every document stays.

    The rows are in the order of mixing, in which the repetitions of a document are far apart.
    """
    drawn = mix(docs, jobs.words(), max_repeats=2)
    ordered = drawn.repartitionByRange("block", "block_order").sortWithinPartitions("block", "block_order")
    return ordered.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document piece, and its place in training sequences of 1024 tokens."""
    return jobs.pack_documents(docs, with_tokens=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
