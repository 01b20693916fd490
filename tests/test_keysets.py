"""Packed key sets give the rows that plain ones give, and large tables are joined with them without a shuffle."""

from __future__ import annotations

import pytest

from tenantcut.operators.keysets import attach_packed_owners, pack_keys, pack_owners
from tenantcut.operators.ownership import Hop, attach_owners
from tenantcut.operators.prune import keep_only, prune
from tenantcut.operators.update import remap_references
from tenantcut.plans import split
from tenantcut.plans.manifest import Manifest, Prune, Remap

REFERENCES = [None, None, -65, -64, -1, 0, 1, 63, 64, 127, 128, 4096, 4097, 2**40, 2**40 + 1, 77, 77]
KEYS = [(-65,), (-1,), (0,), (63,), (63,), (128,), (4097,), (2**40,), (77,), (None,)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_packed_keys_match_as_plain_ones(spark, kind):
    rows = [(i, r) for i, r in enumerate(REFERENCES) if kind == "bigint" or r is None or r < 2**31]
    df = spark.createDataFrame(rows, f"id bigint, ref {kind}")
    keys = spark.createDataFrame(KEYS, "k bigint")
    packed = pack_keys(keys)
    assert packed.count() < 8
    for same in (
        lambda k: prune(df, "ref", k),
        lambda k: prune(df, "ref", k, only_if="id <> 4"),
        lambda k: keep_only(df, "ref", k),
        lambda k: remap_references(df, "ref", k, 5),
    ):
        assert _rows(same(packed)) == _rows(same(keys))


def test_large_key_sets_leave_the_pruned_table_where_it_lies(spark, monkeypatch):
    monkeypatch.setattr(split, "FEW_KEYS", 10)
    tables = {
        "franchise": spark.createDataFrame([(1, "A", "x"), (2, "B", "x")], "id bigint, name string, type string"),
        "orders": spark.range(2000).selectExpr("id", "id % 2 + 1 AS franchise"),
        "staff": spark.range(300).selectExpr("id", "id % 3 AS franchise"),
        "lines": spark.range(9000).selectExpr("id", "nullif(id % 2100, 7) AS order_id", "id % 310 AS employee"),
    }
    by_tenant = Hop("franchise", "franchise")
    steps = (Prune((Hop("order_id", "orders"), by_tenant)), Remap((Hop("employee", "staff"), by_tenant), -1))
    manifest = Manifest(tables={"lines": steps})
    lazy = split.split_tenant(tables, manifest, "A", "A", names=["lines"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with key sets beyond it
    try:
        written = split.split_tenant(tables, manifest, "A", "A", names=["lines"], reuse=True)
        plan = written.tables["lines"]._jdf.queryExecution().executedPlan().toString()
        found = _rows(written.tables["lines"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert found == _rows(lazy.tables["lines"])
    written.close()


def test_packed_owners_match_as_plain_ones(spark):
    names = ["A", "B", "", "D", "E"]
    df = spark.createDataFrame(list(enumerate(REFERENCES)), "id bigint, ref bigint")
    bounds = [(k, names[i % 5], names[(i + i // 5) % 5]) for i, (k,) in enumerate(KEYS) if i not in (4, 9)]
    owners = spark.createDataFrame(bounds, "__key bigint, __owner_lo string, __owner_hi string")
    packed = attach_packed_owners(df, "ref", pack_owners(owners, names), names, "lo", "hi")
    assert _rows(packed) == _rows(attach_owners(df, "ref", owners, "lo", "hi"))


def test_all_tenants_are_split_for_without_shuffling_the_table(spark, monkeypatch):
    monkeypatch.setattr(split, "FEW_KEYS", 10)
    tables = {
        "franchise": spark.createDataFrame([(1, "A", "x"), (2, "B", "x")], "id bigint, name string, type string"),
        "orders": spark.range(2000).selectExpr("id", "id % 3 + 1 AS franchise"),
        "lines": spark.range(9000).selectExpr("id", "nullif(id % 2100, 7) AS order_id"),
    }
    manifest = Manifest(tables={"lines": (Prune((Hop("order_id", "orders"), Hop("franchise", "franchise"))),)})
    lazy = split.split_all(tables, manifest, names=["lines"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with owner maps beyond it
    try:
        written = split.split_all(tables, manifest, names=["lines"], reuse=True)
        plan = written.tables["lines"]._jdf.queryExecution().executedPlan().toString()
        found = _rows(written.tables["lines"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert found == _rows(lazy.tables["lines"])
    written.close()
