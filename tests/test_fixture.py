"""The full migration on the hand-built database, checked row by row."""

from __future__ import annotations

from collections import Counter

import pytest

from tenantcut.operators.checks import find_orphans
from tenantcut.operators.tenants import TenantTypeError, UnknownTenantError
from tenantcut.plans import holders
from tenantcut.plans.split import split_all, split_tenant
from tenantcut.presets.retail_crm import ANONYMOUS_CLIENT as ANON
from tenantcut.presets.retail_crm import DEFAULT_ADMIN as ADMIN
from tenantcut.presets.retail_crm import COPY_REFERENCES, FULL
from tenantcut.presets.retail_crm import SYSTEM_USER as SYS
from tests import fixture


@pytest.fixture(scope="module")
def tables(spark):
    return fixture.build(spark)


@pytest.fixture(scope="module")
def north(tables):
    return split_tenant(tables, FULL, "north", "north_app")


def ids(df, col="id"):
    return sorted(r[0] for r in df.select(col).collect())


def bag(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_tenant_table_is_emptied(north, tables):
    assert north.tables["franchise"].count() == 0
    assert north.tables["franchise"].schema == tables["franchise"].schema


def test_departments_keep_workshops_and_null_types(north):
    d = north.tables["departments"]
    assert ids(d) == [10, 11, 12, 21, 31, 40, 41]
    assert {r.franchise for r in d.collect()} == {None}


def test_users_protect_and_rehome_sentinels(north):
    u = {r.id: r for r in north.tables["users"].collect()}
    assert sorted(u) == [1, 4, SYS, ADMIN]
    assert u[SYS].department_id == 10 and u[ADMIN].department_id == 10
    assert u[1].department_id == 11 and u[4].department_id is None
    assert {r.datasource for r in u.values()} == {"north_app"}
    assert {r.can_login_without_certificate for r in u.values()} == {True}


def test_exemptions_do_not_reach_children(north):
    assert ids(north.tables["newsusers"], "user_id") == [1]
    assert ids(north.tables["client_notes"], "client_id") == [1, 3]
    assert ids(north.tables["goods"]) == [1, 3]
    assert ids(north.tables["lenses"]) == [1, 3]


def test_orders_keep_null_dangling_and_unnamed_owners(north):
    assert ids(north.tables["shop_orders"]) == [100, 102, 103, 104]
    assert ids(north.tables["prescriptions"]) == [1, 3]


def test_history_goes_to_the_system_user(north):
    got = bag(north.tables["orderscomments"], "order_id", "user_id")
    assert got == Counter({(100, 1): 2, (100, SYS): 2, (100, None): 1, (None, SYS): 1})


def test_returns_and_their_lines_follow_different_paths(north):
    assert ids(north.tables["returns"]) == [1, 3]
    assert ids(north.tables["returnedgoods"], "return_id") == [1, 2]


def test_repricing_header_goes_when_any_line_is_foreign(north):
    assert ids(north.tables["reevaluation"]) == [1, 4]
    assert bag(north.tables["reevaluationgoods"], "reeval_id", "dept_id") == Counter({(1, 11): 1, (3, 11): 1})


def test_tenant_columns_are_cleared(north):
    assert bag(north.tables["discounts"], "id", "franchise") == Counter({(1, None): 1, (3, None): 1})
    c = north.tables["client_cards"]
    assert ids(c) == [1, 3, ANON]
    assert {r.franchise for r in c.collect()} == {None}


def test_price_rules_by_entitlement(north):
    assert ids(north.tables["lensesprices"]) == [1, 3, 4]
    assert north.tables["franchisestypes_lensesprices"].count() == 0


def test_city_delete_keeps_null(north):
    assert sorted(north.tables["cities"].select("city").collect(), key=str) == sorted(
        [("Lagos",), (None,)], key=str
    )


def test_settings_are_overwritten_not_inserted(north):
    assert bag(north.tables["innersettings"], "name", "value") == Counter(
        {("hasFranchise", "false"): 1, ("currency", "USD"): 1}
    )


def test_payload_columns_pass_through(north, tables):
    for name, df in north.tables.items():
        got = [(f.name, f.dataType) for f in df.schema.fields]
        assert got == [(f.name, f.dataType) for f in tables[name].schema.fields], name
    row = north.tables["shop_orders"].where("id = 100").collect()[0]
    assert str(row.amount) == "0.25" and row.labels == ["p0", None]


def test_planted_orphans_are_reported(north):
    o = bag(find_orphans(north.tables, FULL.references), "table_name", "column_name", "row_id", "missing_key")
    planted = [
        ("shop_orders", "department", 103, 999),
        ("returns", "department", 3, 20),
        ("returnedgoods", "return_id", 2, 2),
        ("reevaluationgoods", "reeval_id", 3, 3),
        ("discountsdepartments", "department_id", 3, 20),
    ]
    for row in planted:
        assert row in o, (row, o)


def test_unknown_tenant_fails_before_work(tables):
    with pytest.raises(UnknownTenantError):
        split_tenant(tables, FULL, "nobody", "x")
    with pytest.raises(UnknownTenantError):
        split_all(tables, FULL, ["north", "nobody"])


def test_null_type_fails_when_price_rules_are_split(spark, tables):
    t = dict(tables)
    t["franchise"] = spark.createDataFrame(
        [(1, "north", None), (2, "south", "B")], tables["franchise"].select("id", "name", "type").schema
    ).join(tables["franchise"].drop("name", "type"), "id", "left").select(*tables["franchise"].columns)
    with pytest.raises(TenantTypeError):
        split_tenant(t, FULL, "north", "x")
    split_tenant(t, FULL, "north", "x", names=["shop_orders"])


def test_no_office_gives_null_department(spark):
    t = fixture.build(
        spark,
        {"departments": (["id", "franchise", "department_type"], [(11, 1, "shop"), (30, 3, "Офис")])},
    )
    u = {r.id: r.department_id for r in split_tenant(t, FULL, "north", "a").tables["users"].collect()}
    assert u[SYS] is None and u[ADMIN] is None


def test_same_named_rows_are_all_ours(spark):
    t = fixture.build(
        spark,
        {"franchise": (["id", "name", "type"], [(1, "north", "A"), (2, "north", "A"), (3, "hub", "D")])},
    )
    assert ids(split_tenant(t, FULL, "north", "a").tables["shop_orders"]) == [100, 101, 102, 103, 104]


def test_reruns_give_the_same_result(tables):
    a = split_tenant(tables, FULL, "north", "x").tables["orderscomments"]
    b = split_tenant(tables, FULL, "north", "x").tables["orderscomments"]
    assert bag(a, *a.columns[:2]) == bag(b, *b.columns[:2])


@pytest.mark.parametrize("table", ["departments", "users", "shop_orders", "prescriptions", "orderscomments",
                                   "returns", "returnedgoods", "reevaluation", "reevaluationgoods", "client_cards",
                                   "client_notes", "lensesprices", "innersettings", "cities", "newsusers", "goods"])
def test_all_tenants_equal_single_runs(tables, table):
    names = ["north", "south", "hub"]
    apps = {n: f"{n}_app" for n in names}
    together = split_all(tables, FULL, names, apps, names=[table]).tables[table]
    cols = [c for c in together.columns if c not in ("tenant", "labels")]
    got = bag(together, "tenant", *cols)
    want = Counter()
    for n in names:
        single = split_tenant(tables, FULL, n, apps[n], names=[table]).tables[table]
        want.update({(n,) + k: v for k, v in bag(single, *cols).items()})
    assert got == want


@pytest.mark.parametrize(("names", "broadcast"), [(["north", "south", "hub"], 500_000), (["south"], 0)])
def test_orphans_before_the_fan_out_are_those_of_the_copies(monkeypatch, tables, names, broadcast):
    monkeypatch.setattr(holders, "BROADCAST_KEYS", broadcast)
    referring = dict.fromkeys([r.table for r in COPY_REFERENCES] + [r.target for r in COPY_REFERENCES])
    copies = split_all(tables, FULL, names, names=referring, reuse=True)
    found = bag(copies.orphans(COPY_REFERENCES), "tenant", "table_name", "column_name", "row_id", "missing_key")
    assert found
    assert found == bag(find_orphans(copies.tables, COPY_REFERENCES, by=["tenant"]), "tenant", "table_name", "column_name", "row_id", "missing_key")
