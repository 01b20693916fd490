"""Compile a manifest into per-table DataFrames, for one tenant or for many.

``split_tenant`` keeps a row unless one of its steps proves it foreign, using
anti joins against key sets folded outward from the tenant table.

``split_all`` resolves every row's owner names once (the smallest and largest
tenant name its paths reach) and fans each row out to the tenants that keep
it: one tenant when it has one owner, every requested tenant when it has none
or is exempt, nobody when it has two.  The fan-out is an ``explode`` over a
small literal array, so it adds no join and no shuffle, and it gives exactly
the rows that separate single-tenant runs would give.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantcut.functions.columns import as_text, is_true, typed_lit
from tenantcut.plans.parallel import run_all
from tenantcut.operators.keysets import BITS, BROADCAST_BLOCKS, FEW_KEYS, attach_packed_owners, pack_keys, pack_owners
from tenantcut.operators.ownership import (
    attach_owners,
    foreign_for,
    foreign_keys,
    lookup_of,
    owner_names,
    owners_by_children,
)
from tenantcut.operators.prune import keep_only, prune, prune_by_children, prune_by_entitlement, prune_in_place
from tenantcut.operators.tenants import (
    TenantInfo,
    TenantTypeError,
    UnknownTenantError,
    resolve_tenant,
    tenant_names,
    tenant_types,
)
from tenantcut.operators.update import (
    assign,
    delete_where,
    empty_table,
    home_candidate,
    override_settings,
    rehome_rows,
    remap_references,
)
from tenantcut.plans.holders import orphans_of_all
from tenantcut.plans.manifest import (
    APP_NAME,
    CHANGES,
    Assign,
    DeleteWhere,
    Empty,
    Manifest,
    OverrideSettings,
    Prune,
    PruneByChildren,
    PruneByEntitlement,
    Rehome,
    Remap,
)
from tenantcut.plans.stored import NAMES, NOT_FOR
from tenantcut.session import materialize, remove_scratch


# --------------------------------------------------------------------------- one tenant


@dataclass
class TenantSplit:
    """The lazy copy of every table for one tenant."""

    info: TenantInfo
    app_name: str
    tables: dict[str, DataFrame]
    untouched: list[str]
    plan: "_OneTenant" = field(repr=False)

    def changes(self) -> DataFrame:
        """Every value changed in kept rows: ``(table_name, row_id, column_name, old_value, new_value)``."""
        return self.plan.changes()

    def exempted(self) -> DataFrame:
        """Rows kept only because of an exemption guard: ``(table_name, row_id)``."""
        return self.plan.exempted()

    def close(self) -> None:
        """Remove the written lookups; the lazy tables cannot be computed afterwards."""
        remove_scratch(self.plan.made)


class _OneTenant:
    def __init__(
        self, tables: Mapping[str, DataFrame], manifest: Manifest, tenant: str, app_name: str, buckets: Mapping[str, str]
    ):
        m = manifest
        self.buckets = buckets
        self.tables = tables
        self.m = m
        self.info = resolve_tenant(tables[m.tenant_table], tenant, m.tenant_key, m.name_column, m.type_column)
        self.app_name = app_name
        self._keys: dict[tuple, DataFrame] = {}
        self.shared: set[tuple] = set()
        self.made: list[str] = []

    def keys(self, path) -> DataFrame:
        """Foreign key set of a path, built once and shared by every step that looks up the same keys."""
        k = lookup_of(path)
        if k not in self._keys:
            keys = foreign_keys(self.tables, path, self.info.name, self.m.name_column)
            self._keys[k] = self.written_keys(keys) if k in self.shared else keys
        return self._keys[k]

    def written_keys(self, keys: DataFrame) -> DataFrame:
        """A key set computed once, and sent to every task if it fits there, packed if need be."""
        written = materialize(keys, self.made)
        if written.count() <= FEW_KEYS:
            return F.broadcast(written)
        packed = materialize(pack_keys(written), self.made)
        return F.broadcast(packed) if packed.count() <= BROADCAST_BLOCKS else written

    def table(self, name: str) -> DataFrame:
        df = self.tables[name]
        for i, step in enumerate(self.m.tables.get(name, ())):
            if i == 0 and isinstance(step, Prune) and step.path[0].column == self.buckets.get(name):
                df = prune_in_place(df, step.path[0].column, self.keys(step.path), step.only_if)
            else:
                df = self.step(df, step)
        return df

    def step(self, df: DataFrame, s) -> DataFrame:
        t = self.tables
        if isinstance(s, Prune):
            return prune(df, s.path[0].column, self.keys(s.path), s.only_if)
        if isinstance(s, PruneByChildren):
            return prune_by_children(
                df, s.key, t[s.children], s.child_key, s.child_path[0].column, self.keys(s.child_path)
            )
        if isinstance(s, PruneByEntitlement):
            kept, _ = prune_by_entitlement(
                df, t[s.links], self.info.require_type(), s.key, s.link_key, s.type_column
            )
            return kept
        if isinstance(s, DeleteWhere):
            return delete_where(df, s.predicate)
        if isinstance(s, Empty):
            return empty_table(df)
        if isinstance(s, Assign):
            return assign(df, {c: (self.app_name if v is APP_NAME else v) for c, v in s.values.items()})
        if isinstance(s, OverrideSettings):
            return override_settings(df, s.values, s.key_column, s.value_column)
        if isinstance(s, Remap):
            return remap_references(df, s.column, self.keys(s.path), s.to, s.condition)
        if isinstance(s, Rehome):
            cands = t[s.candidates]
            if s.where is not None:
                cands = cands.where(is_true(s.where))
            cands = cands.where(F.col(s.tenant_column).isin(list(self.info.ids)))
            return rehome_rows(df, s.ids, s.column, home_candidate(cands, s.candidate_key), s.key)
        raise TypeError(f"unknown step {s!r}")

    def changes(self) -> DataFrame:
        parts = []
        for name, steps in self.m.tables.items():
            tracked: list[str] = []
            for s in steps:
                cols = list(s.values) if isinstance(s, Assign) else [s.column] if isinstance(s, Remap) else []
                cols += [s.value_column] if isinstance(s, OverrideSettings) else []
                tracked += [c for c in cols if c not in tracked]
            if not tracked:
                continue
            df = self.tables[name]
            key = df.columns[0]
            types = {f.name: f.dataType for f in df.schema.fields}
            seen_change = False
            for s in steps:
                if isinstance(s, CHANGES) and not seen_change:
                    df = df.select("*", *[F.col(c).alias(f"__old_{c}") for c in tracked])
                    seen_change = True
                df = self.step(df, s)
            items = F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        as_text(F.col(f"__old_{c}"), types[c]).alias("old_value"),
                        as_text(F.col(c), types[c]).alias("new_value"),
                        (~F.col(f"__old_{c}").eqNullSafe(F.col(c))).alias("changed"),
                    )
                    for c in tracked
                ]
            )
            parts.append(
                df.select(F.col(key).cast("bigint").alias("row_id"), F.inline(items))
                .where("changed")
                .select(
                    F.lit(name).alias("table_name"), "row_id", "column_name", "old_value", "new_value"
                )
            )
        return _union(parts, "table_name string, row_id bigint, column_name string, old_value string, new_value string")

    def exempted(self) -> DataFrame:
        parts = []
        for name, steps in self.m.tables.items():
            for s in steps:
                if isinstance(s, Prune) and s.only_if is not None:
                    df = self.tables[name]
                    parts.append(
                        keep_only(df, s.path[0].column, self.keys(s.path))
                        .where(~is_true(s.only_if))
                        .select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("bigint").alias("row_id"))
                    )
        return _union(parts, "table_name string, row_id bigint")


def _union(parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        from pyspark.sql import SparkSession

        return SparkSession.active().createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_tenant(
    tables: Mapping[str, DataFrame],
    manifest: Manifest,
    tenant: str,
    app_name: str,
    names: Iterable[str] | None = None,
    reuse: bool = False,
    buckets: Mapping[str, str] | None = None,
) -> TenantSplit:
    """One tenant's copy of every table (or of ``names``), as lazy DataFrames.

    Fails before building any plan when the tenant is unknown, or when a
    selected table is judged by the tenant's type and that type is NULL.
    Tables without steps pass through unchanged.  With ``reuse``, key sets
    that need a join or that several steps share are computed once (see
    :func:`materialize`) and sent to the tables, which are then not shuffled;
    use it when all copies will be written.  ``buckets`` names the column by
    which a table is stored (see :mod:`tenantcut.sources.buckets`); a prune on
    it then leaves the table where it lies.
    """
    plan = _OneTenant(tables, manifest, tenant, app_name, buckets or {})
    selected = list(tables) if names is None else list(names)
    if manifest.needs_type(selected):
        plan.info.require_type()
    if reuse:
        paths = manifest.written_paths(selected)
        plan.shared = {lookup_of(p) for p in paths}
        run_all(lambda p=p: plan.keys(p) for p in paths)
    out = {n: plan.table(n) for n in selected}
    untouched = [n for n in selected if not manifest.tables.get(n)]
    return TenantSplit(plan.info, app_name, out, untouched, plan)


# --------------------------------------------------------------------------- all tenants


AppNames = Mapping[str, str] | Callable[[str], str] | None


class _AllTenants:
    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        manifest: Manifest,
        tenants: Sequence[str] | None,
        app_names: AppNames,
        selected: Sequence[str],
    ):
        m = manifest
        m.check_order()
        self.tables = tables
        self.m = m
        franchise = tables[m.tenant_table]
        self.all_names = tenant_names(franchise, m.name_column)
        typed = tenant_types(franchise, m.tenant_key, m.name_column, m.type_column) if m.needs_type(selected) else None
        self.left_out: list[str] = []
        if tenants is None:
            targets = [n for n in self.all_names if typed is None or typed.get(n) is not None]
            self.left_out = [n for n in self.all_names if n not in targets]
        else:
            known = set(self.all_names)
            targets = list(dict.fromkeys(tenants))
            unknown = [t for t in targets if t not in known]
            if unknown:
                raise UnknownTenantError(f"no tenant row is named exactly {unknown[0]!r}")
        if not targets:
            raise UnknownTenantError("no tenant to split for")
        self.targets = targets
        if app_names is None:
            self.apps = {n: n for n in targets}
        elif callable(app_names):
            self.apps = {n: app_names(n) for n in targets}
        else:
            self.apps = {n: app_names.get(n, n) for n in targets}
        self.types: dict[str, str | None] = {}
        clash = [n for n in selected if "tenant" in tables[n].columns]
        if clash:
            raise ValueError(f"table {clash[0]!r} has a column 'tenant', the name that the result uses; rename it first")
        if typed is not None:
            self.types = {n: typed.get(n) for n in targets}
            missing = [n for n in targets if self.types[n] is None]
            if missing:
                raise TenantTypeError(f"tenant {missing[0]!r} has no type; price rules cannot be judged")
        self._owners: dict[tuple, DataFrame] = {}
        self._sent: dict[tuple, tuple[DataFrame, bool]] = {}
        self.made: list[str] = []
        self._offices: dict[int, dict[str, int]] = {}
        self.written = False

    # -- lookups

    def owners(self, path) -> DataFrame:
        k = lookup_of(path)
        if k not in self._owners:
            owners = owner_names(self.tables, path, self.m.name_column, self.m.unique_keys)
            if self.written and len(path) > 1:
                owners = materialize(owners, self.made)
                self._sent[k] = self.sent(owners)
            self._owners[k] = owners
        return self._owners[k]

    def sent(self, owners: DataFrame) -> tuple[DataFrame, bool]:
        """A written owner map as tables are joined with it, and whether it is packed: sent to every task if it fits there."""
        rows = owners.count()
        if rows <= FEW_KEYS:
            return F.broadcast(owners), False
        packed = materialize(pack_owners(owners, self.all_names), self.made)
        blocks, keys = packed.agg(F.count(F.lit(1)), F.sum(F.bit_count(BITS))).first()
        # A key that comes twice gives two rows, which only the plain map does.
        return (F.broadcast(packed), True) if blocks <= BROADCAST_BLOCKS and keys == rows else (owners, False)

    def attach(self, df: DataFrame, column: str, path, lo: str, hi: str) -> DataFrame:
        """``df`` with the owner bounds that ``column`` leads to."""
        owners = self.owners(path)
        owners, packed = self._sent.get(lookup_of(path), (owners, False))
        if packed:
            return attach_packed_owners(df, column, owners, self.all_names, lo, hi)
        return attach_owners(df, column, owners, lo, hi)

    def child_owners(self, s: PruneByChildren) -> DataFrame:
        k = ("children", s.children, s.child_key, tuple(s.child_path))
        if k not in self._owners:
            owners = owners_by_children(
                self.tables[s.children], s.child_key, s.child_path[0].column, self.owners(s.child_path)
            )
            self._owners[k] = materialize(owners, self.made) if self.written else owners
        return self._owners[k]

    def prepare(self, selected: Iterable[str]) -> None:
        """Build every owner map the selected tables need, paths first, then the pooled children."""
        paths: dict[tuple, tuple] = {}
        children: list[PruneByChildren] = []
        for n in selected:
            for s in self.m.tables.get(n, ()):
                if isinstance(s, (Prune, Remap)):
                    paths[lookup_of(s.path)] = s.path
                elif isinstance(s, PruneByChildren):
                    paths[lookup_of(s.child_path)] = s.child_path
                    children.append(s)
        run_all(lambda p=p: self.owners(p) for p in paths.values())
        run_all(lambda s=s: self.child_owners(s) for s in children)

    def link_stats(self, s: PruneByEntitlement) -> DataFrame:
        return (
            self.tables[s.links]
            .groupBy(F.col(s.link_key).alias("__ekey"))
            .agg(F.count(F.lit(1)).alias("__n_links"), F.collect_set(s.type_column).alias("__link_types"))
        )

    def offices(self, s: Rehome) -> dict[str, int]:
        """Lowest candidate id per tenant name: one small row per tenant."""
        k = id(s)
        if k not in self._offices:
            m = self.m
            cands = self.tables[s.candidates]
            if s.where is not None:
                cands = cands.where(is_true(s.where))
            names = self.tables[m.tenant_table].where(F.col(m.name_column).isNotNull()).select(
                F.col(m.tenant_key).alias("__tid"), F.col(m.name_column).alias("__tname")
            )
            rows = (
                cands.join(names, F.col(s.tenant_column) == F.col("__tid"))
                .groupBy("__tname")
                .agg(F.min(s.candidate_key).alias("__home"))
                .collect()
            )
            self._offices[k] = {r["__tname"]: r["__home"] for r in rows}
        return self._offices[k]

    # -- literals

    def _names_array(self) -> Column:
        return F.array(*[F.lit(n) for n in self.targets])

    @staticmethod
    def _map(values: Mapping[str, object]) -> Column | None:
        if not values:
            return None
        return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])

    def _lookup(self, values: Mapping[str, object], tenant: Column) -> Column:
        mp = self._map(values)
        return F.lit(None) if mp is None else F.try_element_at(mp, tenant)

    # -- per table

    def bounds(self, name: str):
        """The table with owner bounds attached, before any fan-out.

        Returns ``(df, lo, hi, dropped, ent, remaps)``: ``lo``/``hi`` are the
        combined owner bounds (NULL Columns when the table has no prune),
        ``dropped`` marks rows every tenant deletes regardless of owner.
        """
        df = self.tables[name]
        los: list[Column] = []
        his: list[Column] = []
        dropped: Column = F.lit(False)
        ent = False
        remaps = []
        i = 0
        for s in self.m.tables.get(name, ()):
            if isinstance(s, DeleteWhere):
                dropped = dropped | is_true(s.predicate)
            elif isinstance(s, Empty):
                dropped = F.lit(True)
            elif isinstance(s, Prune):
                lo, hi = f"__lo{i}", f"__hi{i}"
                i += 1
                df = self.attach(df, s.path[0].column, s.path, lo, hi)
                if s.only_if is not None:
                    subject = is_true(s.only_if)
                    los.append(F.when(subject, F.col(lo)))
                    his.append(F.when(subject, F.col(hi)))
                else:
                    los.append(F.col(lo))
                    his.append(F.col(hi))
            elif isinstance(s, PruneByChildren):
                lo, hi = f"__lo{i}", f"__hi{i}"
                i += 1
                df = attach_owners(df, s.key, self.child_owners(s), lo, hi)
                los.append(F.col(lo))
                his.append(F.col(hi))
            elif isinstance(s, PruneByEntitlement):
                df = df.join(self.link_stats(s), F.col(s.key) == F.col("__ekey"), "left").drop("__ekey")
                ent = True
            elif isinstance(s, Remap):
                lo, hi = f"__rlo{i}", f"__rhi{i}"
                i += 1
                df = self.attach(df, s.column, s.path, lo, hi)
                remaps.append((s, lo, hi))
        lo_c = None if not los else los[0] if len(los) == 1 else F.least(*los)
        hi_c = None if not his else his[0] if len(his) == 1 else F.greatest(*his)
        return df, lo_c, hi_c, dropped, ent, remaps

    def own_values(self, name: str, remaps) -> Column:
        """The tenants that see a shared row with values of their own; all others see it alike."""
        everyone, nobody = self._names_array(), F.array().cast(NAMES)
        own = nobody
        for s in self.m.tables.get(name, ()):
            if isinstance(s, Assign) and any(v is APP_NAME for v in s.values.values()):
                own = everyone
            elif isinstance(s, Rehome):
                own = F.array_union(own, F.when(F.col(s.key).isin(list(s.ids)), everyone).otherwise(nobody))
        for _, lo, hi in remaps:
            # The owner of what the reference names keeps the reference.
            owned = (F.col(lo) == F.col(hi)) & F.array_contains(everyone, F.col(lo))
            own = F.array_union(own, F.when(owned, F.array(lo)).otherwise(nobody))
        return own

    def table(self, name: str, once: bool = False) -> DataFrame:
        """Every tenant's copy; with ``once``, as rows to store (see :mod:`tenantcut.plans.stored`)."""
        cols = self.tables[name].columns
        df, lo, hi, dropped, ent, remaps = self.bounds(name)
        names, nobody = self._names_array(), F.array().cast(NAMES)
        df = df.where(~dropped)
        everyone = names
        if once:
            if NOT_FOR in cols:
                raise ValueError(f"table {name!r} has a column {NOT_FOR!r}, the name that stored rows use; rename it first")
            own = not_for = self.own_values(name, remaps)
            if ent:
                entitled = F.filter(names, lambda t: F.array_contains("__link_types", self._lookup(self.types, t)))
                not_for = F.array_union(own, F.when(F.col("__n_links").isNull(), nobody).otherwise(F.array_except(names, entitled)))
            df = df.withColumn(NOT_FOR, not_for)
            alike = F.when(F.size(NOT_FOR) < len(self.targets), F.array(F.lit(None).cast("string"))).otherwise(nobody)
            everyone = F.concat(own, alike)
        if lo is None:
            targets = everyone
        else:
            targets = (
                F.when(lo.isNull(), everyone)
                .when((lo == hi) & F.array_contains(names, lo), F.array(lo))
                .otherwise(nobody)
            )
        df = df.withColumn("tenant", F.explode(targets))
        tenant = F.col("tenant")
        if ent:
            entitled = F.col("__n_links").isNull() | F.array_contains(F.col("__link_types"), self._lookup(self.types, tenant))
            df = df.where(entitled | tenant.isNull() if once else entitled)
        if once:
            df = df.withColumn(NOT_FOR, F.when(tenant.isNull(), F.col(NOT_FOR)))
            cols = [NOT_FOR, *cols]
        remap_cols = {id(s): (lo_, hi_) for s, lo_, hi_ in remaps}
        for s in self.m.tables.get(name, ()):
            if isinstance(s, Assign):
                df = assign(df, {c: (self._lookup(self.apps, tenant) if v is APP_NAME else v) for c, v in s.values.items()})
            elif isinstance(s, OverrideSettings):
                df = override_settings(df, s.values, s.key_column, s.value_column)
            elif isinstance(s, Remap):
                lo_, hi_ = remap_cols[id(s)]
                hit = foreign_for(lo_, hi_, tenant)
                if s.condition is not None:
                    hit = hit & is_true(s.condition)
                ctype = df.schema[s.column].dataType
                df = df.withColumn(s.column, F.when(hit, typed_lit(s.to, ctype)).otherwise(F.col(s.column)))
            elif isinstance(s, Rehome):
                home = self._lookup(self.offices(s), tenant)
                df = rehome_rows(df, s.ids, s.column, home, s.key)
        return df.select("tenant", *cols)

    def keepers(self, name: str) -> DataFrame:
        """The input rows with ``__keepers``: how many requested tenants keep each row."""
        df, lo, hi, dropped, ent, _ = self.bounds(name)
        if ent:
            raise ValueError(f"{name}: keeper counts are not defined for entitlement-judged tables")
        n = F.lit(len(self.targets))
        if lo is None:
            k = n
        else:
            k = (
                F.when(lo.isNull(), n)
                .when((lo == hi) & F.array_contains(self._names_array(), lo), F.lit(1))
                .otherwise(F.lit(0))
            )
        return df.withColumn("__keepers", F.when(dropped, F.lit(0)).otherwise(k))


@dataclass
class AllTenantsSplit:
    """The lazy copy of every selected table for many tenants, with a first column ``tenant``."""

    tenants: list[str]
    app_names: dict[str, str]
    tables: dict[str, DataFrame]
    plan: "_AllTenants" = field(repr=False)

    def close(self) -> None:
        """Remove the written lookups; the lazy tables cannot be computed afterwards."""
        remove_scratch(self.plan.made)

    @property
    def left_out(self) -> list[str]:
        """Tenants that were not asked for by name and cannot be split for, because their type is unknown."""
        return self.plan.left_out

    def stored_once(self, name: str) -> DataFrame:
        """The copies of one table with each row that tenants see alike stored once (see :mod:`tenantcut.plans.stored`)."""
        return self.plan.table(name, once=True)

    def orphans(self, references=None) -> DataFrame:
        """Per tenant, kept rows whose non-NULL reference finds no kept target row of the same tenant."""
        refs = self.plan.m.references if references is None else references
        return orphans_of_all(self.plan, [r for r in refs if r.table in self.tables and r.target in self.tables])

    def share_summary(self, names: Iterable[str] | None = None) -> DataFrame:
        """Per table: input rows, rows every tenant keeps, rows one tenant keeps, rows nobody keeps."""
        parts = []
        total = len(self.tenants)
        for name in (self.tables if names is None else names):
            k = self.plan.keepers(name)
            parts.append(
                k.agg(
                    F.count(F.lit(1)).alias("rows"),
                    F.count(F.when(F.col("__keepers") == total, True)).alias("shared_rows"),
                    F.count(F.when((F.col("__keepers") == 1) & F.lit(total != 1), True)).alias("owned_rows"),
                    F.count(F.when(F.col("__keepers") == 0, True)).alias("dropped_rows"),
                ).select(F.lit(name).alias("table_name"), "rows", "shared_rows", "owned_rows", "dropped_rows")
            )
        return _union(parts, "table_name string, rows bigint, shared_rows bigint, owned_rows bigint, dropped_rows bigint")


def split_all(
    tables: Mapping[str, DataFrame],
    manifest: Manifest,
    tenants: Sequence[str] | None = None,
    app_names: AppNames = None,
    names: Iterable[str] | None = None,
    reuse: bool = False,
    lookups_from: AllTenantsSplit | None = None,
) -> AllTenantsSplit:
    """Every requested tenant's copy of each table in one plan per table.

    ``tenants`` defaults to every distinct non-NULL tenant name, without those
    that have no type if a selected table needs it (``left_out`` names them).
    Ownership is
    always judged against all tenant rows, also those not requested.  Fails
    before building any plan when a requested name is unknown, or when a
    selected table needs the tenant type and some requested tenant has none.
    ``app_names`` maps a tenant to its application name (default: the name).

    ``lookups_from`` reuses the owner maps of an earlier split of the same
    tables (owner maps do not depend on which tenants are requested).

    With ``reuse``, every owner map that needs a join is computed once and
    written (see :func:`materialize`) before the tables are planned.  Besides
    sharing the work, the written maps have a known size: they are sent to the
    tables, large ones (orders) packed, and the tables are not shuffled unless
    a map is too large even so.  An unwritten chain of inner joins is
    estimated at the product of its inputs and would be shuffled.
    """
    selected = list(tables) if names is None else list(names)
    plan = _AllTenants(tables, manifest, tenants, app_names, selected)
    if lookups_from is not None:
        plan._owners.update(lookups_from.plan._owners)
        plan._sent.update(lookups_from.plan._sent)
        plan.written = lookups_from.plan.written
    if reuse:
        plan.written = True
        plan.prepare(selected)
    out = {n: plan.table(n) for n in selected}
    return AllTenantsSplit(list(plan.targets), dict(plan.apps), out, plan)


__all__ = ["AllTenantsSplit", "TenantSplit", "materialize", "split_all", "split_tenant"]
