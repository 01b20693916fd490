"""Randomised databases: laws that must hold whatever the data.

The generated rows are made up; keys are drawn so that NULL, dangling and
repeated references all occur, and tenant names repeat and differ only by case.
"""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenantcut.jobs.queries import ORDER_PATH
from tenantcut.operators.ownership import foreign_keys
from tenantcut.operators.prune import prune
from tenantcut.plans.split import split_all, split_tenant
from tenantcut.presets.retail_crm import DEFAULT_ADMIN, SNAPSHOT, SYSTEM_USER

NAMES = st.sampled_from(["north", "North", "south", None])
TYPES = st.sampled_from(["Офис", "Цех", "shop", None])


def ref(n):
    return st.one_of(st.none(), st.integers(1, n))


@st.composite
def databases(draw):
    fr = [(i, draw(NAMES), "A") for i in range(1, draw(st.integers(2, 4)) + 1)]
    if not any(r[1] for r in fr):
        fr[0] = (1, "north", "A")
    dep = [(i, draw(ref(len(fr) + 1)), draw(TYPES)) for i in range(1, draw(st.integers(1, 6)) + 1)]
    nd = len(dep) + 1
    users = [(i, draw(ref(nd)), "x", False) for i in range(1, draw(st.integers(0, 4)) + 1)]
    users += [(SYSTEM_USER, draw(ref(nd)), "x", False), (DEFAULT_ADMIN, draw(ref(nd)), "x", True)]
    orders = [(i, draw(ref(nd))) for i in range(1, draw(st.integers(0, 8)) + 1)]
    emp = st.one_of(st.none(), st.sampled_from([u[0] for u in users] + [99]))
    services = [(i, draw(ref(len(orders) + 1)), draw(emp)) for i in range(1, draw(st.integers(0, 10)) + 1)]
    services += services[: draw(st.integers(0, 2))]
    reev = [(i,) for i in range(1, draw(st.integers(0, 4)) + 1)]
    lines = [(draw(st.integers(1, len(reev) + 1)), draw(ref(nd))) for _ in range(draw(st.integers(0, 8)))]
    return {"franchise": fr, "departments": dep, "users": users, "shop_orders": orders,
            "services": services, "reevaluation": reev, "reevaluationgoods": lines}


SCHEMAS = {
    "franchise": "id bigint, name string, type string",
    "departments": "id bigint, franchise bigint, department_type string",
    "users": "id bigint, department_id bigint, datasource string, can_login_without_certificate boolean",
    "shop_orders": "id bigint, department bigint",
    "services": "id bigint, order_id bigint, employee bigint",
    "reevaluation": "id bigint",
    "reevaluationgoods": "reeval_id bigint, dept_id bigint",
}
TABLES = ["departments", "users", "shop_orders", "services", "reevaluation", "reevaluationgoods"]


def frames(spark, db):
    return {t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in db.items()}


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(db=databases())
def test_all_tenants_equal_separate_runs(spark, db):
    tables = frames(spark, db)
    names = sorted({r[1] for r in db["franchise"] if r[1] is not None})
    together = split_all(tables, SNAPSHOT, names=TABLES)
    for t in TABLES:
        want = Counter()
        for n in names:
            single = split_tenant(tables, SNAPSHOT, n, n, names=[t]).tables[t]
            want.update({(n,) + k: v for k, v in bag(single).items()})
        assert bag(together.tables[t]) == want, t


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(db=databases())
def test_prunes_return_sub_bags_and_keep_schemas(spark, db):
    tables = frames(spark, db)
    tenant = next(r[1] for r in db["franchise"] if r[1] is not None)
    copy = split_tenant(tables, SNAPSHOT, tenant, "app", names=TABLES)
    for t in TABLES:
        out = copy.tables[t]
        assert [(f.name, f.dataType) for f in out.schema.fields] == [
            (f.name, f.dataType) for f in tables[t].schema.fields
        ]
    kept = prune(tables["services"], "order_id", foreign_keys(tables, ORDER_PATH, tenant))
    assert not (bag(kept) - bag(tables["services"]))
    assert copy.tables["services"].count() == kept.count()


@pytest.mark.parametrize("tenant", ["north", "south"])
def test_unowned_rows_reach_every_tenant(spark, tenant):
    db = {
        "franchise": [(1, "north", "A"), (2, "south", "B"), (3, None, "C")],
        "departments": [(1, 1, "shop"), (2, 2, "shop"), (3, 3, "shop"), (4, None, "shop")],
        "users": [(SYSTEM_USER, 1, "x", False), (DEFAULT_ADMIN, 2, "x", False)],
        "shop_orders": [(1, 1), (2, 2), (3, 3), (4, 4), (5, None), (6, 77)],
        "services": [], "reevaluation": [], "reevaluationgoods": [],
    }
    out = split_tenant(frames(spark, db), SNAPSHOT, tenant, "a", names=["shop_orders"]).tables["shop_orders"]
    own = 1 if tenant == "north" else 2
    assert sorted(r.id for r in out.collect()) == sorted([own, 3, 4, 5, 6])
