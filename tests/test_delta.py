"""Deltas: changed rows against a comparison in Python, and copies brought up to date."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import pytest

from tenantcut.jobs import runs
from tenantcut.jobs.delta import apply_delta, run_tenant_delta
from tenantcut.operators.delta import apply_changes, changed_rows, new_rows
from tenantcut.plans.manifest import Manifest
from tenantcut.presets.retail_crm import SNAPSHOT
from tests.helpers import bag, spark_rows

SCHEMA = "id int, name string, other string, tags array<string>, labels map<string, string>"
# Made up for the test: NULLs that change place, moved list borders, repeated and NULL identifiers.
BEFORE = [
    (1, "a", None, ["x"], {"k": "v", "l": "w"}), (2, "a", None, None, None), (3, "a", "b", ["x", None], {}), (4, "a", "b", [], None),
    (5, "gone", None, None, None), (6, "twice", None, None, None), (6, "twice", None, None, None), (7, "p", None, None, None),
    (7, "q", None, None, None), (None, "n", None, None, None), (8, "v", None, None, {"k": None}),
]
AFTER = [
    (1, "a", None, ["x"], {"l": "w", "k": "v"}), (2, None, "a", None, None), (3, "a", "b", [None, "x"], {}), (4, "a", "b", None, None),
    (6, "twice", None, None, None), (7, "q", None, None, None), (7, "p", None, None, None), (None, "m", None, None, None),
    (8, "v", None, None, {"k": ""}), (9, "new", None, None, None),
]


def test_changed_rows_are_those_that_differ_and_lead_to_the_later_table(spark):
    before, after = spark.createDataFrame(BEFORE, SCHEMA), spark.createDataFrame(AFTER, SCHEMA)
    changes = changed_rows(before, after)
    expected = {(2, "update"), (3, "update"), (4, "update"), (5, "delete"), (6, "update"), (None, "update"), (8, "update"), (9, "insert")}
    assert Counter(map(tuple, changes.collect())) == Counter(expected)
    assert bag(spark_rows(apply_changes(before, changes, new_rows(after, changes)))) == bag(AFTER)


def test_other_columns_and_text_identifiers_are_refused(spark):
    rows = spark.createDataFrame(BEFORE, SCHEMA)
    with pytest.raises(ValueError, match="columns differ"):
        changed_rows(rows, rows.drop("tags"))
    with pytest.raises(TypeError, match="'name'"):
        changed_rows(rows.drop("id"), rows.drop("id"))


def test_a_copy_is_brought_up_to_date(spark, sf0001):
    """The earlier snapshot lacks some users, orders and clients of the later one."""
    names = ["franchise", "departments", "users", "client_cards", "shop_orders", "prescriptions", "services"]
    some = Manifest(tables={n: SNAPSHOT.tables[n] for n in names}, references=(), unique_keys=SNAPSHOT.unique_keys)
    later = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in names}
    earlier = {n: df.where("id % 5 <> 3 OR id IS NULL") if n in ("users", "client_cards", "shop_orders") else df for n, df in later.items()}
    folder = tempfile.mkdtemp(prefix="tenantcut-delta-")
    old, new, delta = (os.path.join(folder, x) for x in ("old", "new", "delta"))
    for tables, out in ((earlier, old), (later, new)):
        runs.write_tenant_copy(spark, tables, some, "Zarya Optics", "zarya", out)
    changes = run_tenant_delta(spark, sf0001, some, old, delta)

    copies = [{n: spark.read.parquet(f"{out}/{n}") for n in names} for out in (old, new)]
    updated = apply_delta(spark, copies[0], delta)
    expected = set()
    for n in names:
        rows = [spark_rows(copy[n]) for copy in copies]
        assert bag(spark_rows(updated[n])) == bag(rows[1])
        before, after = (defaultdict(Counter) for _ in rows)
        for by_id, found in zip((before, after), rows, strict=True):
            for row in found:
                by_id[row[0]][repr(row)] += 1
        for i in before.keys() | after.keys():
            if before[i] != after[i]:
                expected.add((n, i, "update" if before[i] and after[i] else "insert" if after[i] else "delete"))
    assert Counter(map(tuple, changes.collect())) == Counter(expected)
    assert {kind for _, _, kind in expected} == {"insert", "delete", "update"}
