"""Whole-column and keyed value changes, as single projections.

Each function keeps the input's column names, order and types: new values are
cast to the column's own type and the original column list is restored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantcut.functions.columns import is_true, typed_lit
from tenantcut.operators.keysets import BLOCK, as_keys, key_match


def delete_where(df: DataFrame, pred: Column | str) -> DataFrame:
    """Drop rows where ``pred`` is TRUE; FALSE and NULL rows stay."""
    return df.where(~is_true(pred))


def empty_table(df: DataFrame) -> DataFrame:
    """No rows, same schema.  Catalyst plans it as an empty relation with no scan."""
    return df.limit(0)


def _replace(df: DataFrame, new: Mapping[str, Column]) -> DataFrame:
    missing = [c for c in new if c not in df.columns]
    if missing:
        raise KeyError(f"columns not in table: {missing}")
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns])


def assign(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set each named column on every row to a value (a Python literal or a Column)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    new = {
        c: (v.cast(types[c]) if isinstance(v, Column) else typed_lit(v, types[c]))
        for c, v in values.items()
    }
    return _replace(df, new)


def override_settings(
    df: DataFrame, values: Mapping[str, str], key_column: str = "name", value_column: str = "value"
) -> DataFrame:
    """Overwrite the value of each listed key; keys not present are not inserted."""
    if not values:
        return df
    vtype = df.schema[value_column].dataType
    expr = None
    for k, v in values.items():
        cond = F.col(key_column) == F.lit(k)
        expr = F.when(cond, typed_lit(v, vtype)) if expr is None else expr.when(cond, typed_lit(v, vtype))
    return _replace(df, {value_column: expr.otherwise(F.col(value_column))})


def remap_references(
    df: DataFrame, column: str, keys: DataFrame, to: int, condition: Column | str | None = None
) -> DataFrame:
    """Repoint references found in ``keys`` to the id ``to``; no row is added or dropped.

    ``keys`` is deduplicated before the left join so that a key listed twice
    cannot duplicate rows; packed keys are distinct.  NULL and unmatched
    references are untouched.
    """
    marks = as_keys(keys)
    if BLOCK not in marks.columns:
        marks = marks.distinct()
    hit = F.col(marks.columns[0]).isNotNull()
    if condition is not None:
        hit = hit & is_true(condition)
    ctype = df.schema[column].dataType
    joined = df.join(marks, key_match(df, column, marks), "left")
    return joined.select(
        *[
            F.when(hit, typed_lit(to, ctype)).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
            for c in df.columns
        ]
    )


def home_candidate(candidates: DataFrame, key: str = "id") -> Column:
    """A scalar subquery picking the lowest candidate id, or NULL when there is none."""
    return candidates.agg(F.min(key)).scalar()


def rehome_rows(df: DataFrame, ids: Iterable[int], column: str, value: Column, key: str = "id") -> DataFrame:
    """Set ``column`` to ``value`` on the rows whose ``key`` is in ``ids``."""
    ids = list(ids)
    ctype = df.schema[column].dataType
    return _replace(df, {column: F.when(F.col(key).isin(ids), value.cast(ctype)).otherwise(F.col(column))})


__all__ = [
    "assign",
    "delete_where",
    "empty_table",
    "home_candidate",
    "override_settings",
    "rehome_rows",
    "remap_references",
]
