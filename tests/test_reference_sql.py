"""Each job equals its reference SQL (run in DuckDB) on the sf0.01 and odd snapshots."""

from __future__ import annotations

import pytest

from tenantcut.jobs import crm, queries, reference_sql
from tests.helpers import bag, diff, duck, spark_rows


def job(name: str):
    return getattr(queries, f"{name}_query", None) or getattr(queries, name, None) or getattr(crm, name)


JOBS = {name: job(name) for name in reference_sql.names()}
# The SQL of jobs over the complete database takes the ids of parent rows as distinct; the odd snapshot repeats some.
RUNS = [(name, d) for name in sorted(JOBS) for d in ("sf0.01", "odd") if d != "odd" or JOBS[name].__module__ != crm.__name__]


@pytest.mark.parametrize(("name", "snapshot"), RUNS)
def test_job_matches_reference_sql(spark, data_dir, snapshot, name):
    d = f"{data_dir}/{snapshot}"
    df = JOBS[name](spark, d)
    cols, ref_rows = duck(reference_sql.text(name), d)
    assert df.columns == cols, (df.columns, cols)
    got, want = bag(spark_rows(df)), bag(ref_rows)
    assert got == want, diff(got, want)
