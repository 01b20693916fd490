"""Orphaned references of every tenant's copy, found before rows are copied to tenants.

A row is held by every tenant, by one, or by none.  A reference is orphaned for
the tenants that hold its row but no row with the key it names.  Comparing the
two sets takes one join over the shared input, however many tenants there are;
only orphans are written out per tenant.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantcut.functions.columns import is_true
from tenantcut.operators.checks import BROADCAST_KEYS, Reference, measured_rows
from tenantcut.plans.manifest import Assign, Rehome, Remap

if TYPE_CHECKING:
    from tenantcut.plans.split import _AllTenants

#: A reference as its holders see it: ``only`` one tenant, all ``but`` one, or (both null) all of them.
LINK = "array<struct<code:int,target:int,missing_key:bigint,only:string,but:string>>"


def _held(plan: "_AllTenants", name: str) -> tuple[DataFrame, dict[int, tuple[str, str]]]:
    """Rows that some requested tenant keeps; ``__only`` names it, or is null where all do."""
    df, lo, hi, dropped, ent, remaps = plan.bounds(name)
    if ent:
        raise ValueError(f"{name}: holders are not defined for tables judged by the tenant's type")
    df = df.where(~dropped)
    if lo is None:
        df = df.withColumn("__only", F.lit(None).cast("string"))
    else:
        df = df.where(lo.isNull() | ((lo == hi) & lo.isin(plan.targets))).withColumn("__only", lo)
    return df, {id(s): bounds for s, *bounds in remaps}


def _links(plan: "_AllTenants", name: str, ref: Reference, code: int, target: int, bounds: dict) -> Column:
    """The values of a reference column and who sees each, after the steps that change it."""
    value, only, nobody = F.col(ref.column).cast("bigint"), F.col("__only"), F.lit(None).cast("string")

    def link(value: Column, only: Column, but: Column = nobody) -> Column:
        return F.struct(
            F.lit(code).alias("code"), F.lit(target).alias("target"), value.cast("bigint").alias("missing_key"),
            only.cast("string").alias("only"), but.cast("string").alias("but"),
        )

    links = F.array(link(value, only))
    for s in plan.m.tables.get(name, ()):
        if isinstance(s, Assign) and ref.column in s.values:
            constant = s.values[ref.column]
            links = F.array(link(F.lit(constant), only)) if constant is not None else F.array().cast(LINK)
        elif isinstance(s, Remap) and s.column == ref.column:
            lo, hi = (F.col(c) for c in bounds[id(s)])
            touched = lo.isNotNull() if s.condition is None else lo.isNotNull() & is_true(s.condition)
            owned = lo == hi
            # The owner of the user still sees it; everybody else sees the stand-in.
            own = F.when(owned & lo.isin(plan.targets) & (only.isNull() | (only == lo)), F.array(link(value, lo)))
            others = F.when(~owned | only.isNotNull() & (only != lo), F.array(link(F.lit(s.to), only))).when(
                only.isNull(), F.array(link(F.lit(s.to), only, lo))
            )
            none = F.array().cast(LINK)
            changed = F.concat(F.coalesce(own.cast(LINK), none), F.coalesce(others.cast(LINK), none))
            links = F.when(touched, changed).otherwise(links.cast(LINK))
        elif isinstance(s, Rehome) and s.column == ref.column:
            homes = plan.offices(s)
            moved = F.array(*[link(F.lit(homes.get(t)), F.lit(t)) for t in plan.targets])
            moved = F.filter(moved, lambda x: only.isNull() | (x["only"] == only))
            links = F.when(F.col(s.key).isin(list(s.ids)), moved.cast(LINK)).otherwise(links.cast(LINK))
    return links.cast(LINK)


def _keys(plan: "_AllTenants", target: str, key: str, code: int) -> DataFrame:
    """Keys of the rows that some tenant holds."""
    held, _ = _held(plan, target)
    keys = held.select(F.lit(code).alias("target"), F.col(key).cast("bigint").alias("missing_key"), "__only")
    return keys.where("missing_key IS NOT NULL")


def _by_key(keys: list[DataFrame]) -> DataFrame:
    """Who holds each key: ``shared`` by all, or by its ``owners``; keys may repeat in the input."""
    owners = reduce(DataFrame.unionByName, keys).groupBy("target", "missing_key")
    return owners.agg(F.bool_or(F.col("__only").isNull()).alias("shared"), F.collect_set("__only").alias("owners"))


def orphans_of_all(plan: "_AllTenants", references: Iterable[Reference]) -> DataFrame:
    """Per tenant, kept rows whose non-NULL reference finds no kept target row of that tenant.

    Returns ``(tenant, table_name, column_name, row_id, missing_key)``; repeated
    rows repeat.  Every table is read once as a child.  References to tables of
    at most :data:`BROADCAST_KEYS` rows are settled without a shuffle, the
    others by one join on numbers.
    """
    references = list(references)
    targets = list(dict.fromkeys((r.target, r.key) for r in references))
    rows = measured_rows(plan.tables, {t for t, _ in targets})
    small = [i for i, (t, _) in enumerate(targets) if rows[t] <= BROADCAST_KEYS]
    children = []
    for name in dict.fromkeys(r.table for r in references):
        held, bounds = _held(plan, name)
        links = [
            _links(plan, name, r, i, targets.index((r.target, r.key)), bounds) for i, r in enumerate(references) if r.table == name
        ]
        row_id = F.col(plan.tables[name].columns[0]).cast("bigint").alias("row_id")
        children.append(held.select(row_id, F.inline(F.concat(*links))))
    links = reduce(DataFrame.unionByName, children).where("missing_key IS NOT NULL")

    everyone = F.array(*[F.lit(t) for t in plan.targets])
    holders = F.when(F.col("only").isNotNull(), F.array("only")).when(
        F.col("but").isNotNull(), F.array_except(everyone, F.array("but"))
    ).otherwise(everyone)
    # Null where the target is shared by all, so that nobody misses it.
    missing = F.when(F.col("shared").isNull(), holders).when(~F.col("shared"), F.array_except(holders, "owners"))
    judged = [(small, F.broadcast), ([i for i in range(len(targets)) if i not in small], lambda keys: keys)]
    links = links.withColumn("tenants", F.lit(None).cast("array<string>"))
    for codes, prepared in judged:
        if not codes:
            continue
        keys = prepared(_by_key([_keys(plan, *targets[i], i) for i in codes]))
        here = F.col("target").isin(codes)
        links = (
            links.join(keys, ["target", "missing_key"], "left")
            .withColumn("tenants", F.when(here, missing).otherwise(F.col("tenants")))
            .where(~here | (F.size("tenants") > 0))
            .drop("shared", "owners")
        )
    names = F.array(*[F.struct(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name")) for r in references])
    found = links.select(F.explode("tenants").alias("tenant"), names[F.col("code")].alias("ref"), "row_id", "missing_key")
    return found.select("tenant", "ref.table_name", "ref.column_name", "row_id", "missing_key")


__all__ = ["orphans_of_all"]
