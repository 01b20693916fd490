"""Intermediate tables and text folding shared by the corpus operators."""

from __future__ import annotations

import atexit
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantcut.session import new_output_dir

#: Tables of at most this many rows may be broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 100_000

_made: list[tuple[SparkSession, str]] = []


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the cluster's shared folder, removed when this process ends."""
    if not _made:
        atexit.register(_remove_made)
    path = new_output_dir(spark, label)
    _made.append((spark, path))
    return path


def _remove_made() -> None:
    for spark, path in _made:
        if spark.sparkContext._jsc is None:
            continue
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _made.clear()


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later jobs start from these files, so a lost executor costs no
    recomputation, and Spark plans joins with the table's real size.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if it has at most :data:`BROADCAST_ROWS` narrow rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def folded(text: Column) -> Column:
    """Text with A-Z in lower case and everything else as it is; null becomes empty."""
    whole = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(whole) == F.char_length(whole)
    return F.when(ascii_only, F.lower(whole)).otherwise(
        F.translate(whole, string.ascii_uppercase, string.ascii_lowercase)
    )
