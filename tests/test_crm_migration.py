"""The whole migration of the complete database against a model that deletes and updates table by table.

The model states the purpose of each table in its own words and runs in
DuckDB; it shares nothing with the manifest but the tables' columns.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tenantcut.jobs import crm
from tenantcut.sources.crm_export import EXPORT, read_crm_export

TENANT, APP = "Zarya Optics", "zarya"
SNAPSHOT = """franchise departments users client_cards client_notes shop_orders prescriptions services reevaluation
reevaluationgoods lensesprices franchisestypes_lensesprices""".split()

# What a row belongs to: "column > table" steps, the last table being one whose rows have an owner of their own.
BELONGS = """
access_journal: department_id > departments
registry_records_settings: department_id > departments
versions_browsers: department_id > departments
departmentssettings: department_id > departments
legalentitiesdepartments: department_id > departments
legalentityrules: department_id > departments
newsdepartments: department_id > departments
newsusers: user_id > users, department_id > departments
goods: location > departments
accessories: id > goods, location > departments
glasses: id > goods, location > departments
lenses: id > goods, location > departments
sunglasses: id > goods, location > departments
supplies: department > departments
cancellations: department > departments
cancellationsgoods: cancellation_id > cancellations, department > departments
revisions: department > departments
revisionscomments: revision_id > revisions, department > departments
revisionsusers: revision_id > revisions, department > departments
revisionsgoods: revision_id > revisions, department > departments
revisionsaccessories: revision_id > revisions, department > departments
revisionsglasses: revision_id > revisions, department > departments
revisionslenses: revision_id > revisions, department > departments
revisionssunglasses: revision_id > revisions, department > departments
orderstosuppliers: department_id > departments
orderstosupplierscomments: ordertosupplier_id > orderstosuppliers, department_id > departments
orderstosuppliersgoods: ordertosupplier_id > orderstosuppliers, department_id > departments
shop_orders: department > departments
returns: order_id > shop_orders, department > departments
returnedgoods: return_id > returns, department > departments
servicesreturns: return_id > returns, department > departments
medicalchartinstances: order_id > shop_orders, department > departments
orderspayments: order_id > shop_orders, department > departments
orderspaymentssections: order_id > shop_orders, department > departments
orderspaymentssubsections: order_id > shop_orders, department > departments
orderscomments: order_id > shop_orders, department > departments
ordersframes: order_id > shop_orders, department > departments
cancelledordersgoods: order_id > shop_orders, department > departments
expectedlenses: order_id > shop_orders, department > departments
expectedglasses: order_id > shop_orders, department > departments
applieddiscounts: order_id > shop_orders, department > departments
services: order_id > shop_orders, department > departments
prescriptions: order_id > shop_orders, department > departments
reevaluationgoods: dept_id > departments
users: department_id > departments
departments: franchise > franchise
client_cards: franchise > franchise
client_notes: client_id > client_cards, franchise > franchise
discounts: franchise > franchise
discountsdepartments: discount_id > discounts, franchise > franchise
discountsdetalizations: common_discount > discounts, franchise > franchise
servicestypes: franchise_id > franchise
servicestypes_groups: servicetype > servicestypes, franchise_id > franchise
"""
# Foreign rows that stay all the same.
STAY = {
    "users": "id IN (1000000000, 1000000001)", "client_cards": "id = 1000000002",
    "departments": "department_type = 'Цех' OR department_type IS NULL",
}
EMPTY = """franchise franchisetypes cldiameters clradiuses orderspaymentssubtypes package_order_categories
franchisestypes_packageordercategories suppliers_integration_settings wholesale_clients""".split()
# New values of kept rows.
SET = {
    "departments": {"franchise": "NULL"}, "client_cards": {"franchise": "NULL"}, "discounts": {"franchise": "NULL"},
    "servicestypes": {"franchise_id": "NULL"},
    "users": {
        "datasource": f"'{APP}'", "can_login_without_certificate": "true",
        "department_id": "CASE WHEN id IN (1000000000, 1000000001) THEN (SELECT min(d.id) FROM departments d JOIN franchise f "
        f"ON d.franchise = f.id WHERE f.name = '{TENANT}' AND department_type = 'Офис') ELSE department_id END",
    },
    **{
        t: {c: f"CASE WHEN {c} IN (FROM foreign_users) THEN 1000000000 ELSE {c} END"}
        for t, c in {"orderscomments": "user_id", "orderstosupplierscomments": "user_id", "supplies": "user_id", "services": "employee"}.items()
    },
    "innersettings": {
        "value": "CASE WHEN name IN ('hasFranchise', 'franchiseTypesMode', 'franchiseFixPrice', 'franchiseConsignation', 'lightVersion1', "
        "'lightVersion1Depot', 'lightVersion1Doctor', 'packageGlassesOrder', 'onePageOrderClientSelection', "
        "'onePageOrderExpectedGlassesMode') THEN 'false' ELSE value END"
    },
}


def foreign(column: str, steps: list[str]) -> str:
    """SQL that is true for rows whose ``column`` leads to another tenant."""
    table = steps[0].split(" > ")[1]
    if table == "franchise":
        return f"{column} IN (SELECT id FROM franchise WHERE name <> '{TENANT}')"
    following = steps[1:] or ["franchise > franchise"]
    return f"{column} IN (SELECT id FROM {table} WHERE {foreign(following[0].split(' > ')[0], following)})"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def model(folder):
    """Every table as the migration should leave it, as ``new_<table>`` beside the input."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SNAPSHOT:
        con.execute(f"CREATE TABLE {t} AS FROM '{folder}/{t}.parquet'")
    for file, tables in EXPORT.items():
        for t, columns in tables.items():
            con.execute(f"CREATE TABLE {t} AS SELECT {columns.replace(' ', ', ')} FROM '{folder}/{file}.parquet' WHERE table_name = '{t}'")
    names = [r[0] for r in con.execute("SHOW TABLES").fetchall()]
    con.execute(f"CREATE VIEW foreign_users AS SELECT id FROM users WHERE {foreign('department_id', ['department_id > departments'])}")
    for t in names:
        con.execute(f"CREATE TABLE new_{t} AS FROM {t}")
    for line in BELONGS.split("\n")[1:-1]:
        table, path = line.split(": ")
        steps = path.split(", ")
        gone = foreign(steps[0].split(" > ")[0], steps)
        con.execute(f"DELETE FROM new_{table} WHERE {gone} AND NOT coalesce({STAY.get(table, 'false')}, false)")
    lines = foreign("dept_id", ["dept_id > departments"])
    con.execute(f"DELETE FROM new_reevaluation WHERE id IN (SELECT reeval_id FROM reevaluationgoods WHERE {lines})")
    for kind in ("accessories", "glasses", "lenses", "sunglasses"):
        links = f"franchisestypes_{kind}prices"
        ours = f"SELECT rule_id FROM {links} WHERE franchise_type = (SELECT type FROM franchise WHERE name = '{TENANT}')"
        con.execute(f"DELETE FROM new_{kind}prices WHERE id IN (SELECT rule_id FROM {links}) AND id NOT IN ({ours})")
        con.execute(f"DELETE FROM new_{links}")
    con.execute("DELETE FROM new_cities WHERE city = 'Москва'")
    for t in EMPTY:
        con.execute(f"DELETE FROM new_{t}")
    for t, values in SET.items():
        con.execute(f"UPDATE new_{t} SET " + ", ".join(f"{c} = {v}" for c, v in values.items()))
    return con, names


def test_every_table_is_as_the_model_leaves_it(spark, folder, model, tmp_path):
    con, names = model
    audit = {r.table_name: r for r in crm.full_migration(spark, folder, TENANT, APP, f"{tmp_path}/copy").collect()}
    assert len(names) == 73 and set(audit) == set(names)
    for t in names:
        copy = f"SELECT * FROM '{tmp_path}/copy/{t}/*.parquet'"
        assert [c[0] for c in con.execute(copy).description] == [c[0] for c in con.execute(f"FROM {t}").description]
        assert con.execute(f"({copy}) EXCEPT ALL FROM new_{t}").fetchall() == [], t
        assert con.execute(f"FROM new_{t} EXCEPT ALL ({copy})").fetchall() == [], t
        assert (audit[t].rows_before, audit[t].rows_left) == tuple(con.execute(f"SELECT (SELECT count(*) FROM {t}), (SELECT count(*) FROM new_{t})").fetchone())


def test_every_path_removes_rows(model):
    """A wrong path would show: each judged table loses some rows of the test data and keeps others."""
    con, _ = model
    for line in BELONGS.split("\n")[1:-1]:
        t = line.split(":")[0]
        before, after = con.execute(f"SELECT (SELECT count(*) FROM {t}), (SELECT count(*) FROM new_{t})").fetchone()
        assert 0 < after < before, t


def test_unpacked_export_has_the_same_tables(spark, folder, tmp_path):
    names = ["goods", "lenses", "newsusers", "users"]
    unpacked = read_crm_export(spark, folder, names, row_ids=True, unpack_to=f"{tmp_path}/unpacked")
    for name, df in read_crm_export(spark, folder, names, row_ids=True).items():
        assert unpacked[name].schema == df.schema
        assert sorted(map(str, unpacked[name].collect())) == sorted(map(str, df.collect()))
    # A table is read from its own partition.
    assert "PartitionFilters: [isnotnull(table_name" in unpacked["lenses"]._jdf.queryExecution().toString()


def test_prunes_show_the_cleared_tenant(spark, folder, model):
    con, _ = model
    for job, column, tables in (
        (crm.prune_discounts, "franchise", crm.DISCOUNTS), (crm.prune_service_types, "franchise_id", crm.SERVICE_TYPES),
    ):
        found = job(spark, folder, TENANT).collect()
        assert {r[column] for r in found} == {None}
        assert {t: sum(r.table_name == t for r in found) for t in tables} == {
            t: con.execute(f"SELECT count(*) FROM new_{t}").fetchone()[0] for t in tables
        }
