"""Row counts and referential checks over snapshots and tenant copies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantcut.operators.keysets import pack_keys, without_packed
from tenantcut.plans.parallel import run_all
from tenantcut.session import materialize


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: ``table.column`` should name a ``target.key``."""

    table: str
    column: str
    target: str
    key: str = "id"


def table_counts(tables: Mapping[str, DataFrame], names: Iterable[str] | None = None) -> DataFrame:
    """``(table_name, rows)``: one global count per table, all in one job."""
    names = list(tables) if names is None else list(names)
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def audit_counts(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows_before, rows_left, rows_deleted)`` for every table of ``before``."""
    b = table_counts(before).withColumnRenamed("rows", "rows_before")
    a = table_counts(after, list(before)).withColumnRenamed("rows", "rows_left")
    return b.join(a, "table_name").select(
        "table_name", "rows_before", "rows_left", (F.col("rows_before") - F.col("rows_left")).alias("rows_deleted")
    )


def find_orphans(
    tables: Mapping[str, DataFrame], references: Iterable[Reference], by: Sequence[str] = ()
) -> DataFrame:
    """Rows whose non-NULL reference matches no row of its target table.

    Output ``(*by, table_name, column_name, row_id, missing_key)``, where
    ``row_id`` is the child's first column after ``by``.  With ``by`` (for
    instance ``["tenant"]`` on an all-tenant split) a reference must be found
    among target rows with the same ``by`` values.  Repeated child rows repeat.
    """
    by = list(by)
    parts = []
    for ref in references:
        child = tables[ref.table]
        target = tables[ref.target].select(
            *[F.col(b).alias(f"__target_{b}") for b in by], F.col(ref.key).alias("__target_key")
        )
        row_id = [c for c in child.columns if c not in by][0]
        cond = F.col(ref.column) == F.col("__target_key")
        for b in by:
            cond = cond & (F.col(b) == F.col(f"__target_{b}"))
        parts.append(
            child.where(F.col(ref.column).isNotNull())
            .join(target, cond, "left_anti")
            .select(
                *by,
                F.lit(ref.table).alias("table_name"),
                F.lit(ref.column).alias("column_name"),
                F.col(row_id).cast("bigint").alias("row_id"),
                F.col(ref.column).cast("bigint").alias("missing_key"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


#: Targets of at most so many rows are sent to every task as keys (about 16 MB); larger ones are packed.
BROADCAST_KEYS = 500_000
#: The packed keys of larger targets are sent to every task up to so many rows in all (about 200 MB).
SENT_BLOCKS = 2_000_000


def measured_rows(tables: Mapping[str, DataFrame], names: Iterable[str]) -> dict[str, int]:
    """Number of rows of each named table; for Parquet tables, from the footers of their files."""
    names = list(names)
    return dict(zip(names, run_all(lambda n=n: tables[n].count() for n in names), strict=True))


def unmatched(links: DataFrame, keys: Sequence[tuple[DataFrame, int]], on: Sequence[str]) -> DataFrame:
    """``links`` without a partner in any of ``keys``, tables with the columns ``on`` and a bound of their rows.

    The last column of ``on`` is a whole number.  Small tables are sent to
    every task, and so are large ones with this number packed (see
    :mod:`tenantcut.operators.keysets`), so that links to them are settled
    where they are read.  Only links to tables that are too large even so are
    shuffled.
    """
    *by, key = on
    few = [df.select(*on) for df, rows in keys if rows <= BROADCAST_KEYS]
    many = [df.select(key, *by) for df, rows in keys if rows > BROADCAST_KEYS]
    if few:
        links = links.join(F.broadcast(reduce(DataFrame.unionByName, few)), list(on), "left_anti")
    packed = run_all(lambda df=df: materialize(pack_keys(df, by)) for df in many)
    sent, shuffled, total = [], [], 0
    for blocks, df in sorted(zip([df.count() for df in packed], packed, strict=True), key=lambda x: x[0]):
        total += blocks
        (sent if total <= SENT_BLOCKS else shuffled).append(df)
    if sent:
        links = without_packed(links, key, F.broadcast(reduce(DataFrame.unionByName, sent)), by)
    if shuffled:
        links = without_packed(links, key, reduce(DataFrame.unionByName, shuffled), by)
    return links


def find_orphans_at_once(
    tables: Mapping[str, DataFrame], references: Iterable[Reference], by: Sequence[str] = (), at_most: Mapping[str, int] | None = None
) -> DataFrame:
    """The rows of :func:`find_orphans` for many references, reading each table once as a child.

    References are settled where they are read, by a broadcast of the keys,
    as far as these fit into every task (see :func:`unmatched`).  ``at_most`` bounds
    the rows of the targets, for lazy tables whose count would cost their
    computation; others are counted.
    """
    references = list(references)
    targets = list(dict.fromkeys((r.target, r.key) for r in references))
    known = dict(at_most or {})
    known |= measured_rows(tables, {t for t, _ in targets} - set(known))
    children = []
    for name in dict.fromkeys(r.table for r in references):
        df = tables[name]
        links = [
            F.struct(
                F.lit(i).alias("code"), F.lit(targets.index((r.target, r.key))).alias("target"),
                F.col(r.column).cast("bigint").alias("missing_key"),
            )
            for i, r in enumerate(references)
            if r.table == name
        ]
        row_id = F.col([c for c in df.columns if c not in by][0]).cast("bigint").alias("row_id")
        children.append(df.select(*by, row_id, F.inline(F.array(*links))))
    orphans = reduce(DataFrame.unionByName, children).where("missing_key IS NOT NULL")
    keys = [
        (tables[target].select(*by, F.lit(i).alias("target"), F.col(key).cast("bigint").alias("missing_key")), known[target])
        for i, (target, key) in enumerate(targets)
    ]
    orphans = unmatched(orphans, keys, [*by, "target", "missing_key"])
    names = F.array(*[F.struct(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name")) for r in references])
    named = orphans.withColumn("ref", names[F.col("code")])
    return named.select(*by, "ref.table_name", "ref.column_name", "row_id", "missing_key")
