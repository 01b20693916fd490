"""A database stored by order: its 13 dependent tables are pruned without moving them, with the same result."""

from __future__ import annotations

import uuid
from collections import Counter
from dataclasses import replace

import pytest

from tenantcut.jobs import crm
from tenantcut.plans.manifest import FILTERS
from tenantcut.plans.split import split_tenant
from tenantcut.presets.retail_crm import FULL, ORDER_DEPENDANTS
from tenantcut.sources.buckets import bucket_columns
from tenantcut.sources.snapshot import read_snapshot
from tests.test_plans import plan

TENANT = "Zarya Optics"


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    database = f"crm_{uuid.uuid4().hex}"
    crm.store_by_order(spark, sf0001, database, buckets=8)
    return f"catalog:{database}"


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are where the foreign orders are too many to broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def moves_rows(df) -> bool:
    """Whether the plan shuffles rows with their order, not only the keys of orders."""
    return any(") Exchange" in block.split("\n")[0] and "order_id#" in block for block in plan(df).split("\n\n"))


def test_order_lines_are_pruned_where_they_lie(spark, stored, no_broadcast):
    whole = FULL.part(ORDER_DEPENDANTS)
    # Without the steps that replace staff, which join by another column.
    part = replace(whole, tables={n: tuple(s for s in steps if isinstance(s, FILTERS)) for n, steps in whole.tables.items()})
    tables = read_snapshot(spark, stored, part.input_tables())
    buckets = bucket_columns(spark, stored, list(tables))
    assert set(ORDER_DEPENDANTS) < set(buckets)
    there = split_tenant(tables, part, TENANT, "z", names=ORDER_DEPENDANTS, buckets=buckets).tables
    assert [n for n, df in there.items() if moves_rows(df)] == []
    moved = split_tenant(tables, part, TENANT, "z", names=["services"]).tables
    assert moves_rows(moved["services"])


def test_copies_are_those_of_the_unsorted_snapshot(spark, sf0001, stored):
    part = FULL.part(ORDER_DEPENDANTS)
    tables = read_snapshot(spark, stored, part.input_tables())
    buckets = bucket_columns(spark, stored, list(tables))
    fast = split_tenant(tables, part, TENANT, "z", names=ORDER_DEPENDANTS, buckets=buckets).tables
    slow = split_tenant(crm.whole_database(spark, sf0001), part, TENANT, "z", names=ORDER_DEPENDANTS).tables
    for name in ORDER_DEPENDANTS:
        got, want = (Counter(map(str, df.collect())) for df in (fast[name], slow[name]))
        assert got == want, name
        assert want, name
