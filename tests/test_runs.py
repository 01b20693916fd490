"""Writing runs: layout, markers, refusal to overwrite, and resuming an all-tenant run."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from tenantcut.jobs import runs
from tenantcut.plans.manifest import Manifest
from tenantcut.jobs.queries import tenant_orphans_query
from tenantcut.presets.retail_crm import FULL, SNAPSHOT
from tenantcut.sources.snapshot import SnapshotError
from tests import fixture


# The tables the resume test splits, with the tables their paths look up.
RESUMED = ["franchise", "departments", "users", "shop_orders", "prescriptions", "orderscomments",
           "reevaluation", "reevaluationgoods", "innersettings"]


@pytest.fixture(scope="module")
def tables(spark):
    return fixture.build(spark)


@pytest.fixture(scope="module")
def some_tables(tables):
    return {n: tables[n] for n in RESUMED}


SOME = Manifest(
    tables={n: FULL.tables[n] for n in RESUMED},
    references=tuple(r for r in FULL.references if r.table in RESUMED and r.target in RESUMED),
    unique_keys=FULL.unique_keys,
)


def fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tenantcut-run-"), "out")


def test_single_tenant_run_writes_every_table_and_a_marker(spark, tables):
    out = fresh()
    audit = {r.table_name: r for r in runs.write_tenant_copy(spark, tables, FULL, "north", "n", out).collect()}
    assert set(audit) == set(tables)
    for name, df in tables.items():
        back = spark.read.parquet(f"{out}/{name}")
        assert [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in df.schema.fields]
        assert back.count() == audit[name].rows_left
        assert audit[name].rows_before == df.count()
        assert audit[name].rows_deleted == audit[name].rows_before - audit[name].rows_left
    assert spark.read.parquet(f"{out}/_complete").collect()[0].tenant == "north"
    assert spark.read.parquet(f"{out}/_orphans").count() > 0


def test_single_tenant_run_never_overwrites(spark, tables):
    out = fresh()
    runs.write_tenant_copy(spark, tables, FULL, "north", "n", out)
    with pytest.raises(Exception):
        runs.write_tenant_copy(spark, tables, FULL, "north", "n", out)


def test_output_inside_the_input_is_refused(spark, sf0001):
    with pytest.raises(SnapshotError):
        runs.run_split_tenant(spark, sf0001, FULL, "north", "n", f"{sf0001}/copy")


def _data(spark, out, names):
    return {n: Counter(tuple(r) for r in runs.read_tenant_table(spark, out, n).drop("labels").collect()) for n in names}


def test_rerun_redoes_only_unfinished_tenants_and_matches_a_fresh_run(spark, some_tables):
    names = ["north", "south", "hub"]
    resumed = fresh()
    runs.write_all_tenants(spark, some_tables, SOME, ["north"], None, resumed)
    assert runs.done_tenants(spark, resumed) == {"north"}
    runs.write_all_tenants(spark, some_tables, SOME, names, None, resumed)
    assert runs.done_tenants(spark, resumed) == set(names)
    once = fresh()
    counts = runs.write_all_tenants(spark, some_tables, SOME, names, None, once)
    assert _data(spark, resumed, RESUMED) == _data(spark, once, RESUMED)
    got = {(r.tenant, r.table_name): r.rows_left for r in counts.collect()}
    assert len(got) == len(names) * len(RESUMED)
    assert got[("north", "franchise")] == 0


def test_nothing_of_a_stopped_run_is_read_after_the_input_changed(spark, some_tables, monkeypatch):
    """The first run stops before its markers; then all orders and the staff of one tenant are gone from the input."""
    out, write = fresh(), runs.write_table

    def stops(df, path, **options):
        if path.endswith(runs.MARKER):
            raise RuntimeError("stopped")
        write(df, path, **options)

    monkeypatch.setattr(runs, "write_table", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        runs.write_all_tenants(spark, some_tables, SOME, ["north", "south"], None, out)
    monkeypatch.undo()
    assert runs.done_tenants(spark, out) == set()
    assert runs.read_tenant_table(spark, out, "shop_orders").count() == 0

    changed = {**some_tables, "shop_orders": some_tables["shop_orders"].where("false"), "users": some_tables["users"].where("id <> 1")}
    once = fresh()
    counts = [runs.write_all_tenants(spark, changed, SOME, ["north", "south"], None, folder) for folder in (out, once)]
    assert _data(spark, out, RESUMED) == _data(spark, once, RESUMED)
    assert Counter(map(tuple, counts[0].collect())) == Counter(map(tuple, counts[1].collect()))
    assert Counter(map(tuple, runs.read_orphans(spark, out).collect())) == Counter(map(tuple, runs.read_orphans(spark, once).collect()))


def test_adding_a_tenant_under_stock_settings_keeps_the_finished_ones(spark, some_tables):
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "static")
    try:
        out = fresh()
        runs.write_all_tenants(spark, some_tables, SOME, ["north"], None, out)
        first = _data(spark, out, RESUMED)
        runs.write_all_tenants(spark, some_tables, SOME, ["north", "south"], None, out)
        both = _data(spark, out, RESUMED)
    finally:
        spark.conf.set(setting, before)
    for name, rows in first.items():
        assert Counter({r: n for r, n in both[name].items() if r[0] == "north"}) == rows


def test_share_summary_does_not_depend_on_the_tenants_written(spark, some_tables):
    found = []
    for names in (["north"], ["north", "south", "hub"]):
        out = fresh()
        runs.write_all_tenants(spark, some_tables, SOME, names, None, out)
        found.append({tuple(r) for r in spark.read.parquet(f"{out}/_share_summary").collect()})
    assert found[0] == found[1]


def test_a_table_with_a_tenant_column_is_refused(spark, some_tables):
    tables = {**some_tables, "users": some_tables["users"].selectExpr("*", "1 AS tenant")}
    with pytest.raises(ValueError, match="column 'tenant'"):
        runs.write_all_tenants(spark, tables, SOME, ["north"], None, fresh())


def test_an_empty_tenant_name_is_read_back_as_it_is(spark, some_tables):
    franchise = some_tables["franchise"].selectExpr(
        *[("if(name = 'north', '', name) AS name" if c == "name" else c) for c in some_tables["franchise"].columns]
    )
    out = fresh()
    counts = runs.write_all_tenants(spark, {**some_tables, "franchise": franchise}, SOME, [""], None, out)
    assert runs.done_tenants(spark, out) == {""}
    assert {r.tenant for r in counts.collect()} == {""}
    assert {r.tenant for r in runs.read_tenant_table(spark, out, "departments").collect()} == {""}


def test_tenants_without_a_type_are_named(spark, sf0001):
    out = fresh()
    runs.run_split_all(spark, sf0001, SNAPSHOT, None, None, out)
    left = {r.tenant for r in spark.read.parquet(f"{out}/_left_out").collect()}
    assert left and left.isdisjoint(runs.done_tenants(spark, out))
    for name in left:
        assert tenant_orphans_query(spark, sf0001, tenant=name).count() > 0
