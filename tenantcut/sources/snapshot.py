"""Snapshots: a mapping from table name to DataFrame, read from Parquet.

Every column is read with its stored name, order and type.  Validation checks
the columns a manifest depends on before any job starts, so a bad input fails
with the table and column named instead of deep inside a plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)
from pyspark.errors import AnalysisException

from tenantcut.plans.manifest import INTEGER, STRING, Manifest

_INTEGERS = (ByteType, ShortType, IntegerType, LongType)


class SnapshotError(ValueError):
    """A table or column the split depends on is missing or has the wrong type."""


#: A snapshot location that starts with this names a database of the session's catalogue.
CATALOGUE = "catalog:"


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a snapshot folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    try:
        if root.startswith(CATALOGUE):
            return spark.table(f"{root.removeprefix(CATALOGUE)}.`{name}`")
        return spark.read.parquet(table_path(root, name))
    except AnalysisException as exc:
        raise SnapshotError(f"table {name!r} is missing under {root}") from exc


def read_snapshot(
    spark: SparkSession, root: str, names: Iterable[str], stored_as: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Read the named tables of one snapshot, failing on the first missing table.

    ``root`` is a folder of Parquet files or ``catalog:`` and a database name.
    ``stored_as`` gives the stored name of tables that are called otherwise there.
    """
    stored = stored_as or {}
    return {n: read_table(spark, root, stored.get(n, n)) for n in names}


def _kind_ok(kind: str, dt: DataType) -> bool:
    if kind == INTEGER:
        return isinstance(dt, _INTEGERS)
    if kind == STRING:
        return isinstance(dt, StringType)
    return True


def validate_snapshot(tables: Mapping[str, DataFrame], manifest: Manifest) -> None:
    """Check every table and column ``manifest`` uses exists with a usable type."""
    for table, cols in manifest.required_columns().items():
        if table not in tables:
            raise SnapshotError(f"table {table!r} is missing")
        fields = {f.name: f.dataType for f in tables[table].schema.fields}
        for column, kind in cols.items():
            if column not in fields:
                raise SnapshotError(f"table {table!r} has no column {column!r}")
            if not _kind_ok(kind, fields[column]):
                raise SnapshotError(
                    f"column {table}.{column} must be of {kind} type, found {fields[column].simpleString()}"
                )


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "errorifexists") -> None:
    """Write one table as Parquet.  The default mode refuses to overwrite anything.

    Rows of a partitioned table are first dealt out by partition in adaptive
    sizes: small partitions give one file instead of one for each task, and a
    large one is still split over many tasks.
    """
    w = (df.hint("rebalance", partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        # Replace only the partitions that ``df`` has rows for, whatever the session's setting.
        w = w.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
