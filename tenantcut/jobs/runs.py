"""Whole-dataset runs: write a tenant's copy, or every tenant's copy, to a new folder.

Both runs validate the snapshot and resolve every tenant before writing
anything, never write into the snapshot folder, and finish with completion
markers, so a half-written output is recognisable and a stopped ``split_all``
can be resumed: a rerun redoes only the tenants that have no marker.  Every
attempt at an all-tenant run writes to folders of its own, and a tenant's
marker names the attempt whose rows count, so nothing that a stopped attempt
left behind is ever read.

Rows that tenants share can be stored once (``share_rows``).  The output is
then about as large as the input, and :func:`read_tenant_table` gives the same
rows; :func:`write_tenant_from_all` writes one tenant's copy out of it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tenantcut.operators.checks import find_orphans_at_once, table_counts
from tenantcut.plans.manifest import Manifest
from tenantcut.plans.parallel import run_all
from tenantcut.plans.split import AppNames, split_all, split_tenant
from tenantcut.plans.stored import NOT_FOR, copied
from tenantcut.sources.buckets import bucket_columns
from tenantcut.sources.snapshot import SnapshotError, read_snapshot, validate_snapshot, write_table

MARKER = "_complete"
AUDIT = "_audit"
ORPHANS = "_orphans"
SCHEMAS = "_schemas"
SUMMARY = "_share_summary"
LEFT_OUT = "_left_out"
MARKER_SCHEMA = "app_name string, tables int, attempt string, tenant string"
#: Attempts whose folders hold shared rows once start with this.
SHARING = "shared-"


def check_target(snapshot_dir: str, out_dir: str) -> None:
    """Refuse an output folder that overlaps the input."""
    a = snapshot_dir.rstrip("/") + "/"
    b = out_dir.rstrip("/") + "/"
    if a.startswith(b) or b.startswith(a):
        raise SnapshotError(f"output folder {out_dir} overlaps the input snapshot {snapshot_dir}")


def _exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    try:
        r = spark.read
        if schema is not None:
            r = r.schema(schema)
        df = r.parquet(path)
        return df
    except AnalysisException:
        return None


def load(
    spark: SparkSession, snapshot_dir: str, manifest: Manifest, extra: Sequence[str] = (),
    stored_as: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read and validate every table ``manifest`` uses (plus ``extra`` pass-through tables)."""
    names = list(dict.fromkeys(list(manifest.input_tables()) + list(extra)))
    tables = read_snapshot(spark, snapshot_dir, names, stored_as)
    validate_snapshot(tables, manifest)
    return tables


def run_split_tenant(
    spark: SparkSession,
    snapshot_dir: str,
    manifest: Manifest,
    tenant: str,
    app_name: str,
    out_dir: str,
    extra: Sequence[str] = (),
    stored_as: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write one tenant's complete dataset under ``out_dir`` and return its audit.

    Layout: ``<out>/<table>`` per table (empty tables keep their schema),
    ``<out>/_orphans`` (kept rows whose reference lost its target),
    ``<out>/_audit`` (rows before, left and deleted per table) and, last,
    ``<out>/_complete``.
    """
    check_target(snapshot_dir, out_dir)
    tables = load(spark, snapshot_dir, manifest, extra, stored_as)
    buckets = bucket_columns(spark, snapshot_dir, list(tables), stored_as)
    return write_tenant_copy(spark, tables, manifest, tenant, app_name, out_dir, buckets)


def write_tenant_copy(
    spark: SparkSession, tables: Mapping[str, DataFrame], manifest: Manifest, tenant: str, app_name: str, out_dir: str,
    buckets: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the tenant's copy of ``tables`` under ``out_dir`` (layout of :func:`run_split_tenant`)."""
    validate_snapshot(tables, manifest)
    copy = split_tenant(tables, manifest, tenant, app_name, reuse=True, buckets=buckets)
    run_all(lambda n=n, df=df: write_table(df, f"{out_dir}/{n}") for n, df in copy.tables.items())
    written = {n: spark.read.parquet(f"{out_dir}/{n}") for n in copy.tables}
    if manifest.references:
        write_table(find_orphans_at_once(written, manifest.references), f"{out_dir}/{ORPHANS}")
    names = list(copy.tables)
    before = run_all(lambda n=n: tables[n].count() for n in names)
    left = run_all(lambda n=n: written[n].count() for n in names)
    audit = spark.createDataFrame(
        [(n, b, a, b - a) for n, b, a in zip(names, before, left)],
        "table_name string, rows_before bigint, rows_left bigint, rows_deleted bigint",
    )
    write_table(audit.coalesce(1), f"{out_dir}/{AUDIT}")
    marker = spark.createDataFrame(
        [(copy.info.name, app_name, len(copy.tables))], "tenant string, app_name string, tables int"
    )
    write_table(marker.coalesce(1), f"{out_dir}/{MARKER}")
    copy.close()
    return spark.read.parquet(f"{out_dir}/{AUDIT}")


def finished_attempts(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """The tenants whose every table has been written, and the attempt that wrote them."""
    m = _exists(spark, f"{out_dir}/{MARKER}", MARKER_SCHEMA)
    return {} if m is None else {r.tenant or "": r.attempt for r in m.orderBy("attempt").collect()}


def done_tenants(spark: SparkSession, out_dir: str) -> set[str]:
    """Tenants whose every table has been written (their marker exists)."""
    return set(finished_attempts(spark, out_dir))


def attempt_dir(out_dir: str, name: str, attempt: str) -> str:
    return f"{out_dir}/{name}/attempt={attempt}"


def run_split_all(
    spark: SparkSession,
    snapshot_dir: str,
    manifest: Manifest,
    tenants: Sequence[str] | None,
    app_names: AppNames,
    out_dir: str,
    extra: Sequence[str] = (),
    stored_as: Mapping[str, str] | None = None,
    share_rows: bool = False,
) -> DataFrame:
    """Write every listed tenant's dataset under ``out_dir``, partitioned by tenant.

    Layout: ``<out>/<table>/attempt=<id>/tenant=<name>/`` per table, ``<out>/_schemas``
    (each table's schema, so tables that end empty keep their columns),
    ``<out>/_share_summary``, ``<out>/_left_out`` (tenants without a type,
    which are left out when ``tenants`` is None) and ``<out>/_complete/tenant=<name>/`` per
    finished tenant, which names its attempt.  Tenants with a marker are
    skipped.  The others are written anew, and what a stopped attempt wrote of
    them is ignored: read the output with :func:`read_tenant_table` and
    :func:`read_orphans`, or take the attempt from the marker.
    With ``share_rows``, rows that tenants see alike are stored once, in the
    partition without a tenant name.
    Returns ``(tenant, table_name, rows_left)``.
    """
    check_target(snapshot_dir, out_dir)
    tables = load(spark, snapshot_dir, manifest, extra, stored_as)
    return write_all_tenants(spark, tables, manifest, tenants, app_names, out_dir, share_rows)


def write_all_tenants(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    manifest: Manifest,
    tenants: Sequence[str] | None,
    app_names: AppNames,
    out_dir: str,
    share_rows: bool = False,
) -> DataFrame:
    """Write every listed tenant's copy of ``tables`` under ``out_dir`` (layout of :func:`run_split_all`)."""
    validate_snapshot(tables, manifest)
    full = split_all(tables, manifest, tenants, app_names)
    left_out = spark.createDataFrame([(t,) for t in full.left_out], "tenant string").coalesce(1)
    write_table(left_out, f"{out_dir}/{LEFT_OUT}", mode="overwrite")
    finished = done_tenants(spark, out_dir)
    pending = [t for t in full.tenants if t not in finished]
    if pending:
        full = split_all(tables, manifest, tenants, app_names, reuse=True)
        todo = split_all(tables, manifest, pending, full.app_names, lookups_from=full)

        write_schemas(spark, todo.tables, out_dir)
        attempt = (SHARING if share_rows else "") + uuid.uuid4().hex
        stored = {n: todo.stored_once(n) for n in todo.tables} if share_rows else todo.tables
        run_all(
            lambda n=n, df=df: write_table(df, attempt_dir(out_dir, n, attempt), partition_by="tenant")
            for n, df in stored.items()
        )
        summary_names = [n for n in todo.tables if not manifest.needs_type([n])]
        # Who shares a row does not depend on which tenants are written.
        every = split_all(tables, manifest, None, names=summary_names, lookups_from=full)
        write_table(every.share_summary(summary_names), f"{out_dir}/{SUMMARY}", mode="overwrite")
        if manifest.references:
            orphans = todo.orphans()
            write_schemas(spark, {ORPHANS: orphans}, out_dir)
            write_table(orphans, attempt_dir(out_dir, ORPHANS, attempt), partition_by="tenant")
        marker = spark.createDataFrame([(full.app_names[t], len(todo.tables), attempt, t) for t in pending], MARKER_SCHEMA)
        write_table(marker, f"{out_dir}/{MARKER}", partition_by="tenant", mode="append")
        full.close()
    return split_all_counts(spark, out_dir, list(full.tables), full.tenants)


def write_schemas(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> None:
    """Record each table's schema, so tables that end empty can still be read with their columns."""
    rows = [(n, df.schema.json()) for n, df in tables.items()]
    df = spark.createDataFrame(rows, "table_name string, schema string").coalesce(1)
    write_table(df, f"{out_dir}/{SCHEMAS}", partition_by="table_name", mode="overwrite")


def read_schemas(spark: SparkSession, out_dir: str) -> dict[str, StructType]:
    """The recorded schema of every table of a ``run_split_all`` output."""
    rows = spark.read.schema("schema string, table_name string").parquet(f"{out_dir}/{SCHEMAS}").collect()
    return {r.table_name: StructType.fromJson(json.loads(r.schema)) for r in rows}


def read_tenant_table(
    spark: SparkSession, out_dir: str, name: str, schemas: Mapping[str, StructType] | None = None,
    finished: Mapping[str, str] | None = None, tenants: Iterable[str] | None = None,
) -> DataFrame:
    """One table of a ``run_split_all`` output, with ``tenant`` as its first column.

    Holds all finished tenants, or those of ``tenants``, whose folders alone are read then.
    """
    schemas = read_schemas(spark, out_dir) if schemas is None else schemas
    if name not in schemas:
        raise SnapshotError(f"no table {name!r} under {out_dir}")
    parts = []
    for attempt, among in _by_attempt(spark, out_dir, finished, tenants):
        path = attempt_dir(out_dir, name, attempt)
        if attempt.startswith(SHARING):
            parts.append(copied(_stored_rows(spark, path, schemas[name], among), among))
        else:
            parts.append(_read_tenants(spark, path, schemas[name], among))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schemas[name])


def _by_attempt(
    spark: SparkSession, out_dir: str, finished: Mapping[str, str] | None, tenants: Iterable[str] | None = None
) -> list[tuple[str, list[str]]]:
    """Each attempt that finished tenants, and the names of those that are asked for."""
    finished = finished_attempts(spark, out_dir) if finished is None else finished
    asked = set(finished if tenants is None else tenants)
    found: dict[str, list[str]] = {}
    for tenant, attempt in finished.items():
        if tenant in asked:
            found.setdefault(attempt, []).append(tenant)
    return sorted(found.items())


def _stored_rows(spark: SparkSession, path: str, schema: StructType, tenants: Iterable[str]) -> DataFrame:
    """The rows of an attempt that stores shared rows once, as they are stored."""
    whole = StructType([*schema.fields, StructField(NOT_FOR, ArrayType(StringType()))])
    rows = spark.read.schema(whole).parquet(path).select(*whole.fieldNames())
    return rows.where(F.col("tenant").isNull() | F.col("tenant").isin(list(tenants)))


def stored_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per table of an all-tenant output: the rows of all finished copies together, and the rows stored for them.

    Returns ``(table_name, copied_rows, stored_rows)``.
    """
    schemas, finished = read_schemas(spark, out_dir), finished_attempts(spark, out_dir)
    parts = []
    for name in sorted(set(schemas) - {ORPHANS}):
        for attempt, among in _by_attempt(spark, out_dir, finished):
            stored = _stored_rows(spark, attempt_dir(out_dir, name, attempt), schemas[name], among)
            copies = F.when(F.col(NOT_FOR).isNull(), 1).otherwise(len(among) - F.size(F.array_intersect(NOT_FOR, F.array(*map(F.lit, among)))))
            parts.append(stored.select(F.lit(name).alias("table_name"), copies.alias("copies")))
    every = spark.createDataFrame([(n,) for n in schemas if n != ORPHANS], "table_name string").coalesce(1)
    counts = reduce(DataFrame.unionAll, parts).groupBy("table_name").agg(F.sum("copies").alias("copied"), F.count(F.lit(1)).alias("stored"))
    zero = F.lit(0).cast("bigint")
    return every.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("copied", zero).alias("copied_rows"), F.coalesce("stored", zero).alias("stored_rows")
    )


def write_tenant_from_all(spark: SparkSession, all_dir: str, tenant: str, out_dir: str) -> DataFrame:
    """Write one finished tenant's copy out of an all-tenant output; return its rows per table.

    Layout: ``<out>/<table>`` per table, ``<out>/_orphans`` and, last,
    ``<out>/_complete``, as :func:`run_split_tenant` writes them.
    """
    check_target(all_dir, out_dir)
    marker = _exists(spark, f"{all_dir}/{MARKER}", MARKER_SCHEMA)
    made = None if marker is None else marker.where(F.coalesce("tenant", F.lit("")) == tenant).first()
    if made is None:
        raise SnapshotError(f"tenant {tenant!r} is not finished under {all_dir}")
    schemas, finished = read_schemas(spark, all_dir), {tenant: made.attempt}
    run_all(
        lambda n=n: write_table(read_tenant_table(spark, all_dir, n, schemas, finished).drop("tenant"), f"{out_dir}/{n}") for n in schemas
    )
    done = spark.createDataFrame([(tenant, made.app_name, made.tables)], "tenant string, app_name string, tables int")
    write_table(done.coalesce(1), f"{out_dir}/{MARKER}")
    return table_counts({n: spark.read.parquet(f"{out_dir}/{n}") for n in schemas if n != ORPHANS})


def read_orphans(spark: SparkSession, out_dir: str) -> DataFrame:
    """The orphaned references of all finished tenants of a ``run_split_all`` output."""
    return read_tenant_table(spark, out_dir, ORPHANS)


def _read_tenants(spark: SparkSession, path: str, schema: StructType, tenants: Iterable[str] | None = None) -> DataFrame:
    rows = spark.read.schema(schema).parquet(path).select(*schema.fieldNames()).withColumn("tenant", _tenant_name())
    return rows if tenants is None else rows.where(F.col("tenant").isin(list(tenants)))


def _tenant_name() -> Column:
    """The tenant of a partition; folders cannot tell an empty name from NULL, and no tenant is NULL."""
    return F.coalesce("tenant", F.lit("")).alias("tenant")


def _rows_left(spark: SparkSession, out_dir: str, name: str, schemas: Mapping[str, StructType], finished: Mapping[str, str]) -> DataFrame:
    """Rows per finished tenant; shared rows are counted before they are dealt out."""
    parts = []
    for attempt, among in _by_attempt(spark, out_dir, finished):
        path, n = attempt_dir(out_dir, name, attempt), F.count(F.lit(1)).alias("n")
        if attempt.startswith(SHARING):
            parts.append(copied(_stored_rows(spark, path, schemas[name], among).groupBy("tenant", NOT_FOR).agg(n), among))
        else:
            parts.append(_read_tenants(spark, path, schemas[name], among).groupBy("tenant").agg(n))
    rows = reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], "tenant string, n bigint")
    return rows.groupBy("tenant").agg(F.sum("n").alias("rows_left"))


def split_all_counts(spark: SparkSession, out_dir: str, names: Sequence[str], tenants: Sequence[str]) -> DataFrame:
    """``(tenant, table_name, rows_left)`` for every finished tenant and table, zeros included."""
    finished = finished_attempts(spark, out_dir)
    done = spark.createDataFrame([(t,) for t in finished if t in set(tenants)], "tenant string").coalesce(1)
    parts = []
    schemas = read_schemas(spark, out_dir)
    for name in names:
        counts = _rows_left(spark, out_dir, name, schemas, finished)
        parts.append(
            done.join(counts, "tenant", "left").select(
                "tenant", F.lit(name).alias("table_name"), F.coalesce("rows_left", F.lit(0)).cast("bigint").alias("rows_left")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_all_tenants_table(
    spark: SparkSession, tables: Mapping[str, DataFrame], manifest: Manifest, name: str, out_dir: str,
    tenants: Sequence[str] | None = None, app_names: AppNames = None,
) -> DataFrame:
    """Write one table for every tenant, partitioned by tenant, and read it back."""
    copy = split_all(tables, manifest, tenants, app_names, names=[name], reuse=True)
    df = copy.tables[name]
    write_table(df, f"{out_dir}/{name}", partition_by="tenant")
    return _read_tenants(spark, f"{out_dir}/{name}", df.schema)


__all__ = [
    "check_target",
    "write_all_tenants",
    "write_tenant_copy",
    "done_tenants",
    "load",
    "finished_attempts",
    "read_orphans",
    "read_tenant_table",
    "run_split_all",
    "run_split_tenant",
    "split_all_counts",
    "stored_counts",
    "table_counts",
    "write_all_tenants_table",
    "write_tenant_from_all",
]
