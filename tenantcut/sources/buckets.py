"""A snapshot stored so that large tables need not be shuffled to be pruned.

A database that is split many times is worth storing by the column that most
prunes join on.  :func:`store_snapshot` writes such tables to the session's
catalogue in buckets of that column; splits of ``catalog:<database>`` then join
each bucket where it lies, and only the keys of foreign parents move.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tenantcut.functions.columns import spread_reference
from tenantcut.plans.parallel import run_all
from tenantcut.sources.snapshot import CATALOGUE


def store_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str, by: Mapping[str, str], buckets: int
) -> None:
    """Write ``tables`` to a database of the catalogue, those in ``by`` in buckets of the column it names.

    Refuses to replace a table.  ``buckets`` should be at least the number of
    shuffle partitions, so that a bucket fits into a task.  Rows that have NULL
    in the column share a bucket, but many tasks write it and it has many files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def store(name: str, df: DataFrame) -> None:
        column = by.get(name)
        if column is None:
            df.write.format("parquet").saveAsTable(f"`{database}`.`{name}`")
            return
        dealt = df.repartition(buckets, spread_reference(df, column))
        dealt.write.format("parquet").bucketBy(buckets, column).sortBy(column).saveAsTable(f"`{database}`.`{name}`")

    run_all(lambda n=n, df=df: store(n, df) for n, df in tables.items())


def bucket_columns(
    spark: SparkSession, root: str, names: list[str], stored_as: Mapping[str, str] | None = None
) -> dict[str, str]:
    """The column by which each table of a snapshot is bucketed; tables without buckets, or with several columns, are absent."""
    if not root.startswith(CATALOGUE):
        return {}
    found = {}
    for name in names:
        stored = (stored_as or {}).get(name, name)
        columns = [c.name for c in spark.catalog.listColumns(f"{root.removeprefix(CATALOGUE)}.`{stored}`") if c.isBucket]
        if len(columns) == 1:
            found[name] = columns[0]
    return found
