"""Ownership paths: how a row reaches its tenant through foreign keys.

A path is a tuple of :class:`Hop` s.  The first hop names a column of the
table being split and the table it points at; each further hop names a column
of the previous hop's table.  The last hop points at the tenant table.

Two compilations of a path are offered:

* :func:`foreign_keys` folds from the (small) tenant table outward with semi
  joins and yields the keys that lead to another tenant.  Anti-joining a table
  with that key set is the single-tenant prune.
* :func:`owner_names` resolves, once for all tenants, the smallest and largest
  non-NULL tenant name each key reaches.  Equal bounds mean one owner, NULL
  bounds mean no owner, different bounds mean several.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantcut.functions.columns import reference_match
from tenantcut.operators.tenants import foreign_tenants

KEY = "__key"
LO = "__owner_lo"
HI = "__owner_hi"


@dataclass(frozen=True)
class Hop:
    """One foreign-key step: ``column`` of the current table joins ``table.key``."""

    column: str
    table: str
    key: str = "id"


Path = tuple[Hop, ...]


def lookup_of(path: Sequence[Hop]) -> tuple:
    """What a path looks up: the key of its first target and the rest of the way, whichever column leads there."""
    return (path[0].table, path[0].key, *path[1:])


def foreign_keys(
    tables: Mapping[str, DataFrame], path: Sequence[Hop], tenant: str, name: str = "name"
) -> DataFrame:
    """Keys of ``path[0].table`` whose whole path ends at another tenant.

    Returns a one-column DataFrame named ``__key``.  A NULL or dangling link at
    any hop keeps the key out of the set, so such rows are never pruned.
    """
    last = path[-1]
    keys = foreign_tenants(tables[last.table], tenant, key=last.key, name=name).select(
        F.col(last.key).alias(KEY)
    )
    for i in range(len(path) - 2, -1, -1):
        hop, nxt = path[i], path[i + 1]
        parent = tables[hop.table]
        keys = parent.join(keys, reference_match(parent, nxt.column, KEY), "left_semi").select(
            F.col(hop.key).alias(KEY)
        )
    return keys


def owner_names(
    tables: Mapping[str, DataFrame],
    path: Sequence[Hop],
    name: str = "name",
    unique: Collection[tuple[str, str]] = (),
) -> DataFrame:
    """``(__key, __owner_lo, __owner_hi)`` for every key of ``path[0].table`` that reaches a named tenant.

    Each hop is an inner join followed by a per-key min/max, so duplicated
    parents can never multiply rows downstream and a key reaching two tenants
    keeps both bounds.  For a ``(table, key)`` pair listed in ``unique`` (a
    declared primary key) the join already yields one row per key and the
    aggregation is skipped.
    """
    unique = set(unique)
    last = path[-1]
    owners = tables[last.table].where(F.col(name).isNotNull() & F.col(last.key).isNotNull())
    if (last.table, last.key) in unique:
        owners = owners.select(F.col(last.key).alias(KEY), F.col(name).alias(LO), F.col(name).alias(HI))
    else:
        owners = owners.groupBy(F.col(last.key).alias(KEY)).agg(F.min(name).alias(LO), F.max(name).alias(HI))
    for i in range(len(path) - 2, -1, -1):
        hop, nxt = path[i], path[i + 1]
        parent = tables[hop.table].select(F.col(hop.key).alias("__pk"), F.col(nxt.column).alias("__fk"))
        joined = parent.where(F.col("__pk").isNotNull()).join(owners, F.col("__fk") == F.col(KEY))
        if (hop.table, hop.key) in unique:
            owners = joined.select(F.col("__pk").alias(KEY), LO, HI)
        else:
            owners = joined.groupBy(F.col("__pk").alias(KEY)).agg(F.min(LO).alias(LO), F.max(HI).alias(HI))
    return owners


def owners_by_children(children: DataFrame, child_key: str, child_column: str, owners: DataFrame) -> DataFrame:
    """Owner bounds of parent keys, pooled over the children that point at them.

    A parent with children in two tenants gets both names as bounds; a parent
    whose children reach no named tenant is absent.
    """
    lines = children.select(F.col(child_key).alias("__parent"), F.col(child_column).alias("__ref"))
    return (
        lines.where(F.col("__parent").isNotNull())
        .join(owners, F.col("__ref") == F.col(KEY))
        .groupBy(F.col("__parent").alias(KEY))
        .agg(F.min(LO).alias(LO), F.max(HI).alias(HI))
    )


def attach_owners(df: DataFrame, column: str, owners: DataFrame, lo: str, hi: str) -> DataFrame:
    """Left-join owner bounds onto ``df`` by ``column``; unmatched rows get NULL bounds."""
    side = owners.select(F.col(KEY).alias("__okey"), F.col(LO).alias(lo), F.col(HI).alias(hi))
    return df.join(side, reference_match(df, column, "__okey"), "left").drop("__okey")


def foreign_for(lo: str, hi: str, tenant) -> "F.Column":
    """TRUE when owner bounds hold a name other than ``tenant`` (a Column or a name; NULL is nobody's name)."""
    t = F.lit(tenant) if isinstance(tenant, str) else tenant
    return F.col(lo).isNotNull() & ~(F.col(lo).eqNullSafe(t) & F.col(hi).eqNullSafe(t))
