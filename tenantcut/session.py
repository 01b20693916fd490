"""Session settings and the shared folder where jobs write their output."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Settings the split relies on: adaptive execution re-plans joins with runtime
# sizes and splits skewed join partitions (one flagship store or the
# anonymous client can hold a large share of a table's rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write under.

    This is ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    without one, a ``_tenantcut`` folder in the warehouse of a local session.
    On a cluster the setting is required, because executors do not share
    local folders.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tenantcut"
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


_scratch: dict[str, SparkSession] = {}


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for intermediate tables, removed by :func:`remove_scratch` or when this process ends."""
    if not _scratch:
        atexit.register(remove_scratch)
    path = new_output_dir(spark, label)
    _scratch[path] = spark
    return path


def materialize(df: DataFrame, made: list[str] | None = None) -> DataFrame:
    """Compute a lookup once for several consumers.

    The result is written as Parquet to a new folder under the session's
    shared folder and read back, which also cuts its lineage: a lost executor
    costs a re-read, not a recomputation from the inputs.  The folder is noted
    in ``made`` and goes when the process ends, if not before.
    """
    path = scratch_dir(df.sparkSession, "lookup")
    df.write.parquet(path)
    if made is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_scratch(paths: Iterable[str] | None = None) -> None:
    """Remove folders that :func:`scratch_dir` has given out (all of them by default), and no others."""
    for path in list(_scratch) if paths is None else list(paths):
        spark = _scratch.pop(path, None)
        if spark is None or spark.sparkContext._jsc is None:
            continue
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def setting(spark: SparkSession, key: str, default: str | None = None) -> str | None:
    """A job parameter from the session conf (``spark.tenantcut.<key>``)."""
    return spark.conf.get(f"spark.tenantcut.{key}", default)
