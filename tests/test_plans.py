"""Physical plans: no Python in the hot path, no nested loops, pruning and pushdown reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from tenantcut.jobs import queries as q


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
LOOP_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize(
    "job",
    [q.tenant_services, q.tenant_users, q.tenant_reevaluation, q.tenant_lensesprices, q.tenant_departments,
     q.tenant_orphans_query, q.tenant_value_changes_query, q.order_owners_query, q.reevaluation_owners_query,
     q.price_rules_by_type_query, q.tenant_share_summary_query],
)
def test_no_python_and_no_nested_loops(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in PYTHON_NODES + LOOP_NODES:
        assert node not in text, node


def test_all_tenant_fan_out_is_a_generate_not_a_join(spark, sf001):
    from tenantcut.jobs.runs import load
    from tenantcut.plans.split import split_all
    from tenantcut.presets.retail_crm import SNAPSHOT

    t = load(spark, sf001, SNAPSHOT)
    text = plan(split_all(t, SNAPSHOT, names=["services"]).tables["services"])
    assert "Generate" in text
    for node in PYTHON_NODES + LOOP_NODES:
        assert node not in text, node


def test_tenant_name_filter_reaches_the_scan(spark, sf001):
    text = plan(q.foreign_orders_query(spark, sf001))
    assert "Not(EqualTo(name,Zarya Optics))" in text
    assert "ReadSchema: struct<id:bigint,department:bigint>" in text
    assert "ReadSchema: struct<id:bigint,franchise:bigint>" in text


def test_emptied_tables_scan_nothing(spark, sf001):
    text = plan(q.tenant_franchise(spark, sf001))
    assert "Scan parquet" not in text
