"""Bringing a tenant's copy up to date: what changed since it was split, ready to load.

A tenant that already works with its own copy need not load everything again:
``run_tenant_delta`` splits the newer snapshot, compares it with the copy and
writes only the rows to insert, replace and delete.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantcut.jobs.runs import MARKER, check_target, load
from tenantcut.operators.delta import CHANGES_SCHEMA, apply_changes, changed_rows, new_rows
from tenantcut.plans.manifest import Manifest
from tenantcut.plans.parallel import run_all
from tenantcut.plans.split import split_tenant
from tenantcut.sources.snapshot import write_table

CHANGES = "_changes"


def write_delta(spark: SparkSession, earlier: Mapping[str, DataFrame], later: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write what turns the tables ``earlier`` into ``later``; return ``(table_name, row_id, change)``.

    Layout: ``<out>/_changes/table_name=<name>/`` lists the identifiers that
    differ, ``<out>/<table>`` holds the full new rows of inserts and updates,
    and ``<out>/_complete`` is written last.
    """
    parts = [changed_rows(earlier[n], df).select(F.lit(n).alias("table_name"), "*") for n, df in later.items()]
    write_table(reduce(DataFrame.unionAll, parts), f"{out_dir}/{CHANGES}", partition_by="table_name")
    run_all(
        lambda n=n, df=df: write_table(new_rows(df, read_changes(spark, out_dir, n)), f"{out_dir}/{n}") for n, df in later.items()
    )
    marker = spark.createDataFrame([(len(later),)], "tables int")
    write_table(marker.coalesce(1), f"{out_dir}/{MARKER}")
    return read_changes(spark, out_dir)


def read_changes(spark: SparkSession, delta_dir: str, table: str | None = None) -> DataFrame:
    """The identifiers that differ, of all tables or of one."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{delta_dir}/{CHANGES}").select("table_name", "row_id", "change")
    return changes if table is None else changes.where(F.col("table_name") == table)


def apply_delta(spark: SparkSession, copy: Mapping[str, DataFrame], delta_dir: str) -> dict[str, DataFrame]:
    """The tables of ``copy`` brought up to date with a finished delta, as lazy DataFrames."""
    spark.read.parquet(f"{delta_dir}/{MARKER}")  # fails where the delta is incomplete
    return {n: apply_changes(df, read_changes(spark, delta_dir, n), spark.read.parquet(f"{delta_dir}/{n}")) for n, df in copy.items()}


def run_tenant_delta(
    spark: SparkSession, snapshot_dir: str, manifest: Manifest, copy_dir: str, out_dir: str, stored_as: Mapping[str, str] | None = None
) -> DataFrame:
    """Write what changed since the copy in ``copy_dir`` (made by ``run_split_tenant``) was split.

    Tenant and application name are those of the copy.
    """
    check_target(snapshot_dir, out_dir)
    check_target(copy_dir, out_dir)
    made_for = spark.read.parquet(f"{copy_dir}/{MARKER}").first()
    tables = load(spark, snapshot_dir, manifest, stored_as=stored_as)
    later = split_tenant(tables, manifest, made_for.tenant, made_for.app_name, reuse=True)
    earlier = {n: spark.read.parquet(f"{copy_dir}/{n}") for n in later.tables}
    changes = write_delta(spark, earlier, later.tables, out_dir)
    later.close()
    return changes
