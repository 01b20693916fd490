"""Snapshot reading and validation: missing tables and columns, wrong types, extra columns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tenantcut.jobs import queries
from tenantcut.presets.retail_crm import SNAPSHOT, SNAPSHOT_TABLES
from tenantcut.sources.snapshot import SnapshotError, read_snapshot, validate_snapshot


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_snapshot(spark, sf0001, SNAPSHOT_TABLES)


def test_counts_every_table(spark, sf0001, tables):
    got = {r.table_name: r.rows for r in queries.read_snapshot_query(spark, sf0001).collect()}
    assert got == {n: df.count() for n, df in tables.items()}


def test_missing_table_is_named(spark):
    empty = tempfile.mkdtemp(prefix="tenantcut-empty-")
    with pytest.raises(SnapshotError, match="franchise"):
        read_snapshot(spark, empty, ["franchise"])


def test_missing_column_is_named(tables):
    t = dict(tables)
    t["users"] = t["users"].drop("datasource")
    with pytest.raises(SnapshotError, match=r"users.*datasource"):
        validate_snapshot(t, SNAPSHOT)


def test_reference_columns_must_be_integers(tables):
    t = dict(tables)
    t["services"] = t["services"].withColumn("order_id", F.col("order_id").cast("string"))
    with pytest.raises(SnapshotError, match=r"services\.order_id"):
        validate_snapshot(t, SNAPSHOT)


@pytest.mark.parametrize("table,column", [("franchise", "name"), ("franchise", "type"),
                                          ("departments", "department_type"),
                                          ("franchisestypes_lensesprices", "franchise_type")])
def test_name_columns_must_be_strings(tables, table, column):
    t = dict(tables)
    t[table] = t[table].withColumn(column, F.lit(1))
    with pytest.raises(SnapshotError, match=rf"{table}\.{column}"):
        validate_snapshot(t, SNAPSHOT)


def test_extra_columns_are_allowed(tables):
    t = dict(tables)
    t["shop_orders"] = t["shop_orders"].withColumn("extra_payload", F.array(F.lit("x")))
    validate_snapshot(t, SNAPSHOT)


def test_snapshot_folder_layout(sf0001):
    for n in SNAPSHOT_TABLES:
        assert os.path.exists(os.path.join(sf0001, f"{n}.parquet"))
