"""Reports over the complete database as the CRM's bulk export holds it."""

import os

import duckdb
import pytest

from tenantcut.jobs import crm
from tenantcut.jobs.crm import full_migration, full_orphans, full_split_all, full_value_changes
from tenantcut.operators import checks
from tenantcut.operators.checks import Reference, find_orphans, find_orphans_at_once
from tenantcut.presets.retail_crm import SETTINGS_OFF

TENANT = "Zarya Optics"

FOREIGN = f"""
WITH foreign_departments AS (
  SELECT d.id FROM departments d JOIN franchise f ON d.franchise = f.id WHERE f.name <> '{TENANT}'),
foreign_tenants AS (SELECT id FROM franchise WHERE name <> '{TENANT}'),
foreign_users AS (SELECT id FROM users WHERE department_id IN (FROM foreign_departments)),
foreign_orders AS (SELECT id FROM shop_orders WHERE department IN (FROM foreign_departments)),
foreign_purchases AS (
  SELECT id FROM crm_stock WHERE table_name = 'orderstosuppliers' AND department_id IN (FROM foreign_departments))
"""
VALUE_CHANGES = f"""{FOREIGN}
SELECT table_name, row_id, 'franchise' AS column_name, franchise::text AS old_value, NULL AS new_value
FROM crm_offices WHERE table_name = 'discounts' AND franchise NOT IN (FROM foreign_tenants)
UNION ALL
SELECT table_name, row_id, 'franchise_id', franchise_id::text, NULL
FROM crm_catalogues WHERE table_name = 'servicestypes' AND franchise_id NOT IN (FROM foreign_tenants)
UNION ALL
SELECT table_name, row_id, 'value', value, 'false' FROM crm_catalogues
WHERE table_name = 'innersettings' AND name IN {tuple(SETTINGS_OFF)} AND value IS DISTINCT FROM 'false'
UNION ALL
SELECT table_name, row_id, 'user_id', user_id::text, '1000000000' FROM crm_order_parts
WHERE table_name = 'orderscomments' AND user_id IN (FROM foreign_users) AND user_id <> 1000000000
  AND (order_id IS NULL OR order_id NOT IN (FROM foreign_orders))
UNION ALL
SELECT table_name, row_id, 'user_id', user_id::text, '1000000000' FROM crm_stock
WHERE user_id IN (FROM foreign_users) AND user_id <> 1000000000 AND (
  table_name = 'supplies' AND (department IS NULL OR department NOT IN (FROM foreign_departments))
  OR table_name = 'orderstosupplierscomments'
    AND (ordertosupplier_id IS NULL OR ordertosupplier_id NOT IN (FROM foreign_purchases)))
"""
# Kept rows of three tables whose reference finds no kept target.
ORPHANS = f"""{FOREIGN},
kept_orders AS (SELECT id FROM shop_orders WHERE id NOT IN (FROM foreign_orders)),
kept_goods AS (SELECT id FROM crm_stock WHERE table_name = 'goods'
  AND (location IS NULL OR location NOT IN (FROM foreign_departments)))
SELECT table_name, 'order_id' AS column_name, row_id, order_id AS missing_key FROM crm_order_parts
WHERE table_name IN ('cancelledordersgoods', 'orderspayments')
  AND order_id NOT IN (FROM foreign_orders) AND order_id NOT IN (FROM kept_orders)
UNION ALL
SELECT table_name, 'goods_id', row_id, goods_id FROM crm_order_parts
WHERE table_name = 'cancelledordersgoods' AND (order_id IS NULL OR order_id NOT IN (FROM foreign_orders))
  AND goods_id NOT IN (FROM kept_goods)
UNION ALL
SELECT table_name, 'id', row_id, id FROM crm_stock
WHERE table_name = 'lenses' AND id NOT IN (FROM kept_goods)
  AND id NOT IN (SELECT id FROM crm_stock WHERE table_name = 'goods' AND location IN (FROM foreign_departments))
"""


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def db(folder):
    con = duckdb.connect()
    for t in ("franchise", "departments", "users", "shop_orders", "crm_catalogues", "crm_stock", "crm_order_parts", "crm_offices"):
        con.execute(f"CREATE VIEW {t} AS FROM '{folder}/{t}.parquet'")
    return con


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_value_changes_beyond_the_snapshot(spark, folder, db):
    expected = db.execute(VALUE_CHANGES).fetchall()
    tables = {r[0] for r in expected}
    assert tables == {"discounts", "servicestypes", "innersettings", "orderscomments", "supplies", "orderstosupplierscomments"}
    found = full_value_changes(spark, folder, TENANT).collect()
    assert _sorted(r for r in found if r.table_name in tables) == _sorted(expected)
    assert {"departments", "users", "client_cards", "services"} <= {r.table_name for r in found}


def test_orphans_of_the_whole_migration(spark, folder, db):
    expected = db.execute(ORPHANS).fetchall()
    found = full_orphans(spark, folder, TENANT).collect()
    tables = ("cancelledordersgoods", "orderspayments", "lenses")
    assert expected
    assert _sorted(r for r in found if r.table_name in tables) == _sorted(expected)


def test_migration_writes_the_same_orphans(spark, folder, tmp_path):
    small = folder.replace("sf0.01", "sf0.001")
    full_migration(spark, small, TENANT, TENANT, f"{tmp_path}/copy")
    written = spark.read.parquet(f"{tmp_path}/copy/_orphans").collect()
    # The report names rows of exported tables by the export's number, the copy by the table's own first column.
    found = full_orphans(spark, small, TENANT).collect()
    assert written and _sorted((r[0], r[1], r[3]) for r in written) == _sorted((r[0], r[1], r[3]) for r in found)


def test_split_of_all_tenants_checks_every_reference(monkeypatch, spark, folder):
    manifests = []
    monkeypatch.setattr(crm, "write_all_tenants", lambda spark, tables, manifest, *others: manifests.append(manifest))
    full_split_all(spark, folder, [TENANT], None, "unused")
    checked = {(r.table, r.column) for r in manifests[0].references}
    assert {("goods", "location"), ("revisions", "department"), ("supplies", "user_id"), ("orderscomments", "user_id")} <= checked


def test_one_join_finds_the_same_orphans_of_each_tenant(spark):
    tables = {
        "lines": spark.createDataFrame([("x", 1, 7), ("y", 1, 7), ("y", 2, 8)], "tenant string, id long, a long"),
        "heads": spark.createDataFrame([("x", 7), ("y", 8)], "tenant string, id long"),
    }
    references = [Reference("lines", "a", "heads")]
    found = find_orphans_at_once(tables, references, by=["tenant"]).collect()
    assert _sorted(found) == _sorted(find_orphans(tables, references, by=["tenant"]).collect()) == [("y", "lines", "a", 1, 7)]


def test_one_join_finds_the_same_orphans(spark):
    tables = {
        "lines": spark.createDataFrame([(1, 1, 7), (1, 1, 7), (2, None, 8), (3, 2, None)], "id long, a long, b int"),
        "heads": spark.createDataFrame([(2,), (2,), (None,)], "id long"),
        "others": spark.createDataFrame([(7,)], "id int"),
    }
    references = [Reference("lines", "a", "heads"), Reference("lines", "b", "others")]
    found = find_orphans_at_once(tables, references).collect()
    assert _sorted(found) == _sorted(find_orphans(tables, references).collect())
    assert _sorted(found) == [("lines", "a", 1, 1), ("lines", "a", 1, 1), ("lines", "b", 2, 8)]


@pytest.mark.parametrize("blocks", [1000, 30, 0])
def test_orphans_of_large_tables_are_found_without_shuffling_rows(spark, monkeypatch, blocks):
    monkeypatch.setattr(checks, "BROADCAST_KEYS", 10)
    monkeypatch.setattr(checks, "SENT_BLOCKS", blocks)
    tables = {
        "lines": spark.range(3000).selectExpr("id", "nullif(id - 70, 5) AS a", "CAST(id % 900 AS int) AS b", "id % 7 AS c"),
        "heads": spark.range(2000).where("id % 3 > 0").unionAll(spark.range(9)),
        "others": spark.range(800),
        "few": spark.range(6),
    }
    references = [Reference("lines", "a", "heads"), Reference("lines", "b", "others"), Reference("lines", "c", "few")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables beyond it
    try:
        found = find_orphans_at_once(tables, references)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = _sorted(found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == _sorted(find_orphans(tables, references).collect())
    assert ("hashpartitioning" in plan) == (blocks < 1000)
