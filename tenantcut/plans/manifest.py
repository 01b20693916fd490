"""The manifest: for each table, the ordered steps that make a tenant's copy.

A manifest is plain data.  Paths are tuples of :class:`Hop`; predicates are SQL
expression text (or Columns) over the table's own columns.  Lookups always read
the original snapshot, so the order of tables does not matter; within one table
the steps run in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column

from tenantcut.operators.checks import Reference
from tenantcut.operators.ownership import Hop, Path, lookup_of

INTEGER = "integer"
STRING = "string"
ANY = "any"


class _AppName:
    """Marker for "the application name of this run"."""

    def __repr__(self) -> str:
        return "APP_NAME"


APP_NAME = _AppName()


@dataclass(frozen=True, eq=False)
class Prune:
    """Drop rows whose ``path`` ends at another tenant, where ``only_if`` is TRUE."""

    path: Path
    only_if: str | Column | None = None


@dataclass(frozen=True, eq=False)
class PruneByChildren:
    """Drop a row when any row of ``children`` pointing at it (``child_key``) is foreign by ``child_path``."""

    children: str
    child_key: str
    child_path: Path
    key: str = "id"


@dataclass(frozen=True, eq=False)
class PruneByEntitlement:
    """Keep rules unlinked in ``links`` or linked to the tenant's type."""

    links: str
    link_key: str = "rule_id"
    type_column: str = "franchise_type"
    key: str = "id"


@dataclass(frozen=True, eq=False)
class DeleteWhere:
    """Drop rows where the predicate is TRUE; FALSE and NULL stay."""

    predicate: str | Column


@dataclass(frozen=True, eq=False)
class Empty:
    """Remove every row and keep the schema."""


@dataclass(frozen=True, eq=False)
class Assign:
    """Set columns on every kept row: a literal, or :data:`APP_NAME`."""

    values: Mapping[str, object]


@dataclass(frozen=True, eq=False)
class OverrideSettings:
    """Overwrite the values of listed keys of a key-value table; insert none."""

    values: Mapping[str, str]
    key_column: str = "name"
    value_column: str = "value"


@dataclass(frozen=True, eq=False)
class Remap:
    """Repoint ``path[0].column`` to ``to`` where the referenced row's ``path`` ends at another tenant.

    ``condition`` is an extra guard on the row being changed.
    """

    path: Path
    to: int
    condition: str | Column | None = None

    @property
    def column(self) -> str:
        return self.path[0].column


@dataclass(frozen=True, eq=False)
class Rehome:
    """Set ``column`` of rows ``ids`` to the lowest ``candidates`` id owned by the tenant.

    A candidate is a row of ``candidates`` matching ``where`` whose
    ``tenant_column`` is the id of a tenant row named exactly as the tenant.
    With no candidate the column becomes NULL.
    """

    ids: tuple[int, ...]
    column: str
    candidates: str
    tenant_column: str
    where: str | Column | None = None
    key: str = "id"
    candidate_key: str = "id"


FILTERS = (Prune, PruneByChildren, PruneByEntitlement, DeleteWhere, Empty)
CHANGES = (Assign, OverrideSettings, Remap, Rehome)


@dataclass(frozen=True, eq=False)
class Manifest:
    """Steps per table plus the tenant table's layout and the declared references.

    ``unique_keys`` lists ``(table, column)`` pairs known to hold no value
    twice (primary keys); owner resolution then skips a deduplicating
    aggregation for them.  Leave a key out when in doubt: the result is the
    same, only a little more work is done.
    """

    tables: Mapping[str, tuple]
    tenant_table: str = "franchise"
    tenant_key: str = "id"
    name_column: str = "name"
    type_column: str = "type"
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    unique_keys: frozenset[tuple[str, str]] = frozenset()

    def input_tables(self) -> list[str]:
        """Every table the split reads or writes, in a stable order."""
        seen: dict[str, None] = {self.tenant_table: None}
        for name, steps in self.tables.items():
            seen[name] = None
            for step in steps:
                for t in _tables_of(step):
                    seen[t] = None
        return list(seen)

    def required_columns(self) -> dict[str, dict[str, str]]:
        """Columns each table must have, with the kind of type they need."""
        req: dict[str, dict[str, str]] = {}

        def need(table: str, column: str, kind: str) -> None:
            cur = req.setdefault(table, {})
            if cur.get(column, ANY) == ANY:
                cur[column] = kind

        need(self.tenant_table, self.tenant_key, INTEGER)
        need(self.tenant_table, self.name_column, STRING)

        def walk(table: str, path: Path) -> None:
            cur = table
            for hop in path:
                need(cur, hop.column, INTEGER)
                need(hop.table, hop.key, INTEGER)
                cur = hop.table

        for name, steps in self.tables.items():
            for s in steps:
                if isinstance(s, Prune):
                    walk(name, s.path)
                elif isinstance(s, PruneByChildren):
                    need(name, s.key, INTEGER)
                    need(s.children, s.child_key, INTEGER)
                    walk(s.children, s.child_path)
                elif isinstance(s, PruneByEntitlement):
                    need(self.tenant_table, self.type_column, STRING)
                    need(name, s.key, INTEGER)
                    need(s.links, s.link_key, INTEGER)
                    need(s.links, s.type_column, STRING)
                elif isinstance(s, Assign):
                    for c in s.values:
                        need(name, c, ANY)
                elif isinstance(s, OverrideSettings):
                    need(name, s.key_column, STRING)
                    need(name, s.value_column, STRING)
                elif isinstance(s, Remap):
                    need(name, s.column, INTEGER)
                    walk(name, s.path)
                elif isinstance(s, Rehome):
                    need(name, s.key, INTEGER)
                    need(name, s.column, INTEGER)
                    need(s.candidates, s.candidate_key, INTEGER)
                    need(s.candidates, s.tenant_column, INTEGER)
        for table, cols in self.columns.items():
            for c, kind in cols.items():
                need(table, c, kind)
        for ref in self.references:
            need(ref.table, ref.column, INTEGER)
            need(ref.target, ref.key, INTEGER)
        return req

    def needs_type(self, names=None) -> bool:
        """Whether any (selected) table is judged by the tenant's type."""
        return any(
            isinstance(s, PruneByEntitlement)
            for n, steps in self.tables.items()
            if names is None or n in names
            for s in steps
        )

    def part(self, names: Iterable[str]) -> "Manifest":
        """The manifest of the named tables alone; it needs only the tables that their steps read."""
        tables = {n: self.tables.get(n, ()) for n in names}
        part = replace(self, tables=tables, columns={}, references=())
        used = part.input_tables()
        return replace(part, columns={t: c for t, c in self.columns.items() if t in used and t != self.tenant_table})

    def written_paths(self, names=None) -> list[Path]:
        """One path for each lookup of the (selected) tables that needs a join or that several steps share."""
        uses: dict[tuple, list[Path]] = {}
        for n, steps in self.tables.items():
            if names is not None and n not in names:
                continue
            for s in steps:
                path = s.child_path if isinstance(s, PruneByChildren) else getattr(s, "path", None)
                if path is not None:
                    uses.setdefault(lookup_of(path), []).append(path)
        return [paths[0] for paths in uses.values() if len(paths) > 1 or len(paths[0]) > 1]

    def check_order(self) -> None:
        """Row filters must precede value changes within a table."""
        for name, steps in self.tables.items():
            changed = False
            for s in steps:
                if isinstance(s, CHANGES):
                    changed = True
                elif changed and isinstance(s, FILTERS):
                    raise ValueError(f"{name}: {type(s).__name__} follows a value change")


def _tables_of(step) -> list[str]:
    if isinstance(step, (Prune, Remap)):
        return [h.table for h in step.path]
    if isinstance(step, PruneByChildren):
        return [step.children] + [h.table for h in step.child_path]
    if isinstance(step, PruneByEntitlement):
        return [step.links]
    if isinstance(step, Rehome):
        return [step.candidates]
    return []


__all__ = [
    "ANY",
    "APP_NAME",
    "Assign",
    "DeleteWhere",
    "Empty",
    "Hop",
    "INTEGER",
    "Manifest",
    "OverrideSettings",
    "Prune",
    "PruneByChildren",
    "PruneByEntitlement",
    "Reference",
    "Rehome",
    "Remap",
    "STRING",
]
