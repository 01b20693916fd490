"""Column expressions with SQL's three-valued logic made explicit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BooleanType, DataType


def predicate(value: Column | str) -> Column:
    """Accept a Column or a SQL boolean expression text."""
    return F.expr(value) if isinstance(value, str) else value


def is_true(value: Column | str) -> Column:
    """TRUE only where the predicate is TRUE; FALSE and NULL both give FALSE.

    This is how a SQL ``DELETE ... WHERE`` treats its condition: a NULL
    comparison never deletes a row.
    """
    return F.coalesce(predicate(value), F.lit(False))


def typed_lit(value: object, data_type: DataType) -> Column:
    """A literal cast to the target column's type, so NULLs are never ``void``."""
    return F.lit(value).cast(data_type)


def as_text(value: Column, data_type: DataType) -> Column:
    """Render a value as text: integers in decimal, booleans 'true'/'false'."""
    if isinstance(data_type, BooleanType):
        return F.when(value, F.lit("true")).when(~value, F.lit("false"))
    return value.cast("string")


# Distinct stand-in keys given to NULL references before a shuffle.
NULL_SPREAD = 1 << 16


def spread_reference(df: DataFrame, column: str) -> Column:
    """The reference itself or, for NULL, a negative stand-in derived from the row's first other column."""
    others = [f.name for f in df.schema.fields if f.name != column and isinstance(f.dataType, AtomicType)]
    row = [F.col(c) for c in others[:1]] or [F.col(column)]
    return F.coalesce(F.col(column), F.lit(-1) - F.pmod(F.xxhash64(*row), F.lit(NULL_SPREAD)))


def reference_match(df: DataFrame, column: str, key: str) -> Column:
    """Join condition ``df.column = key`` that keeps NULL references off a single reducer.

    A NULL never matches, but as a join key every NULL hashes to the same
    shuffle partition, and a nullable reference can hold a large share of a
    table.  The key used for partitioning is therefore that of
    :func:`spread_reference`; the ``IS NOT NULL`` half of the condition keeps
    stand-ins from matching.
    """
    return (spread_reference(df, column) == F.col(key)) & F.col(column).isNotNull()
