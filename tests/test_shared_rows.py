"""Rows that tenants share, stored once: the same copies, no version of a row twice, and the way back to one copy."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from tenantcut.jobs import runs
from tenantcut.plans.split import split_all
from tenantcut.plans.stored import NOT_FOR, copied
from tenantcut.presets.retail_crm import FULL
from tests import fixture

# One table for each way in which tenants see a row differently or not at all.
TABLES = ["departments", "users", "services", "shop_orders", "lensesprices", "innersettings", "reevaluation", "franchise"]


@pytest.fixture(scope="module")
def part():
    return FULL.part(TABLES)


@pytest.fixture(scope="module")
def tables(spark, part):
    built = fixture.build(spark)
    # Order lines without an order: every tenant has them, and the owner of their employee sees another value.
    users = [r.id for r in built["users"].select("id").collect()]
    services = spark.createDataFrame([(100 + i, None, u) for i, u in enumerate([*users, None, 999])], "id long, order_id long, employee long")
    built["services"] = built["services"].unionByName(services, allowMissingColumns=True)
    return {n: built[n] for n in part.input_tables()}


@pytest.fixture(scope="module")
def tenants(spark, tables, part):
    return split_all(tables, part, names=TABLES).tenants


def rows(df) -> Counter:
    return Counter(tuple(map(str, r)) for r in df.collect())


@pytest.mark.parametrize("name", TABLES)
def test_stored_rows_give_every_copy_and_hold_no_version_twice(tables, part, tenants, name):
    split = split_all(tables, part, names=[name])
    stored = split.stored_once(name)
    want = rows(split.tables[name])
    assert rows(copied(stored, tenants)) == want
    found = stored.drop("tenant", NOT_FOR)
    assert rows(found).keys() == {r[1:] for r in want}
    if name not in ("users", "services"):  # a tenant's own value may be the common one
        assert max(rows(found).values(), default=1) == 1


def test_stored_rows_do_not_grow_with_tenants(tables, part, tenants):
    assert len(tenants) > 2
    shared = [
        split_all(tables, part, tenants[:n], names=["services"]).stored_once("services").where(f"{NOT_FOR} IS NOT NULL").count()
        for n in (2, len(tenants))
    ]
    assert shared[0] == shared[1] > 0


def test_runs_of_both_layouts_hold_the_same_copies(spark, tables, part, tenants):
    """The second run finishes what the first began with other settings, so that one output has both layouts."""
    out, plain, one = (os.path.join(tempfile.mkdtemp(prefix="tenantcut-shared-"), "out") for _ in range(3))
    runs.write_all_tenants(spark, tables, part, tenants[:1], None, out)
    counts = runs.write_all_tenants(spark, tables, part, tenants, {tenants[1]: "shop"}, out, share_rows=True)
    want = runs.write_all_tenants(spark, tables, part, tenants, {tenants[1]: "shop"}, plain)
    assert rows(counts) == rows(want)
    for name in TABLES:
        copies = rows(runs.read_tenant_table(spark, plain, name))
        assert rows(runs.read_tenant_table(spark, out, name)) == copies
        of_one = rows(runs.read_tenant_table(spark, out, name, tenants=[tenants[1]]))
        assert of_one == Counter({r: n for r, n in copies.items() if r[0] == tenants[1]})

    runs.write_tenant_from_all(spark, out, tenants[1], one)
    for name in TABLES:
        assert rows(spark.read.parquet(f"{one}/{name}")) == rows(
            runs.read_tenant_table(spark, plain, name).where(f"tenant = '{tenants[1]}'").drop("tenant")
        )
    assert spark.read.parquet(f"{one}/_complete").first().app_name == "shop"
    with pytest.raises(runs.SnapshotError, match="not finished"):
        runs.write_tenant_from_all(spark, out, "nobody", f"{one}-2")
