"""Each corpus operator applied to the tables of one folder; every job takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantcut.llm.exact_dedup import mark_copies
from tenantcut.llm.license_scan import scan_licenses
from tenantcut.llm.mixing import mix
from tenantcut.llm.near_dedup import near_duplicates
from tenantcut.llm.ngram_lm import score_texts
from tenantcut.llm.packing import pack
from tenantcut.llm.segments import with_crc32
from tenantcut.llm.token_counts import count_tokens
from tenantcut.llm.token_store import read_tokens, write_tokens
from tenantcut.llm.toxicity import held_out, passages, train
from tenantcut.llm.warc import read_archives, write_archives
from tenantcut.llm.work import scratch_dir

#: Id that ends every document in token files and packed sequences.
END_ID = 2
#: Tokens from which a document is too long for one training sequence.
TOKEN_LIMIT = 2048
#: Probability from which a document counts as toxic.
TOXIC = 0.7


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text: str = "text") -> Column:
    """Number of words of a text column, as a cheap measure of its tokens."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its group of near copies."""
    groups = near_duplicates(_documents(spark, folder), shingle_words=3, max_distance=2)
    return groups.withColumnRenamed("id", "doc_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training mixture: every document at least once, the smallest source up to four times."""
    docs = _documents(spark, folder)
    drawn = mix(docs.select("doc_id", "source", words().alias("tokens")), F.col("tokens"), max_repeats=4)
    return drawn.select("document.*", "epoch", "block", "block_order")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files; read back where each one starts and a checksum of its ids."""
    path = scratch_dir(spark, "token-files")
    write_tokens(_documents(spark, folder), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return with_crc32(read_tokens(spark, path))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than :data:`TOKEN_LIMIT` tokens."""
    counts = count_tokens(_documents(spark, folder).select("doc_id", "text"), _tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return pack_documents(_documents(spark, folder))


def pack_documents(docs: DataFrame, with_tokens: bool = False) -> DataFrame:
    """Pack ``docs`` into sequences of 1024 tokens, with the ids of each piece or their checksum."""
    pieces = pack(docs, _tokenizer("byte_bpe_50k.json"), END_ID, capacity=1024, with_tokens=with_tokens)
    return pieces.withColumn("length", F.col("length").cast("long"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the row that stays of those with equal text: the one with the largest doc_id."""
    marked = mark_copies(_documents(spark, folder).select("doc_id", "text"), keep="largest")
    return marked.select("document.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxic_passages(docs: DataFrame, spark: SparkSession, folder: str, text_col: str = "text") -> DataFrame:
    """Toxicity of ``docs``, learned from the labelled documents of ``folder`` that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train(_documents(spark, folder), labels.select("doc_id", "toxic"), "doc_id", "text")
    return passages(docs, model, text_col)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document and its toxic passages."""
    scored = toxic_passages(_documents(spark, folder).select("doc_id", "text"), spark, folder)
    row_id = F.col("row.doc_id")
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scored.select(row_id.alias("doc_id"), held_out(row_id).alias("held_out"), "score", predicted, "passages")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one in seven, by checksum of doc_id, is never learned from."""
    docs = _documents(spark, folder)
    share = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    unseen = F.coalesce(share == 2, F.lit(False))
    return score_texts(docs, ~unseen).withColumn("held_out", unseen)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back what they hold of each page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    records = read_archives(write_archives(pages, scratch_dir(spark, "warc")), with_payload=False)

    def page(urn: str) -> Column:
        return F.nullif(F.substring_index(urn, ":", -1), F.lit("")).cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
