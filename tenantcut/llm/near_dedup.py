"""Near-duplicate detection: SimHash fingerprints linked by meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantcut.llm.components import component_roots
from tenantcut.llm.work import written

SEED = 42
#: Shingle hashes whose bits are counted at a time, which bounds memory for very long texts.
CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint of a text: bit i is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()  # for bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` (a long, or a struct as it is) and ``fingerprint`` (as a signed 64-bit integer) of every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [simhash(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.int64())], ["id", "fingerprint"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    given = docs.schema[id_col].dataType
    kind = given.simpleString() if isinstance(given, StructType) else "bigint"
    return docs.select(F.col(id_col).cast(kind).alias("id"), text.alias("text")).mapInArrow(each, f"id {kind}, fingerprint long")


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints with at most ``max_distance`` differing bits.

    Every distinct fingerprint emits all variants within half the distance.
    Two fingerprints within the distance share a variant, and all fingerprints
    that share one are within the distance of each other.  So linking each to
    the smallest one of its variant loses no connection, and a variant has no
    more fingerprints than its ball has points (65 for a distance of 2).
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even: each side covers half of it")
    flips = [sum(1 << i for i in bits) for r in range(max_distance // 2 + 1) for bits in combinations(range(64), r)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in flips])
    variants = prints.select("fingerprint").distinct().select("fingerprint", F.explode(masks).alias("mask"))
    variants = variants.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    smallest = F.first("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    pairs = variants.select(smallest.alias("a"), F.col("fingerprint").alias("b")).where("a != b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: ``id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest identifier in the group.  Null and empty
    texts, and texts of white space only, have fingerprint zero and are linked
    like any other.  Texts shorter than a shingle count as one shingle.  Rows
    that repeat an identifier are compared each by their own text.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    roots = component_roots(linked_fingerprints(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).join(roots, "fingerprint", "left")
    classes = written(classes.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "classes")
    firsts = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = written(classes.join(firsts, "root").select("fingerprint", "component_id"), "members")
    code = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(members, "fingerprint").select("id", code.alias("fingerprint"), "component_id")
