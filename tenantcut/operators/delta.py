"""Rows that differ between two states of a table, found without shuffling whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType, StructType

ROW_ID = "row_id"
CHANGE = "change"
CHANGES_SCHEMA = "table_name string, row_id bigint, change string"


def _comparable(value: Column, kind: DataType) -> Column:
    """``value`` in a form whose hash tells NULLs, list borders and map entries apart; hashes skip NULLs."""
    if isinstance(kind, MapType):
        value = F.array_sort(F.map_entries(value))
        kind = ArrayType(StructType().add("key", kind.keyType).add("value", kind.valueType))
    if isinstance(kind, ArrayType):
        items = F.transform(value, lambda item: _comparable(item, kind.elementType))
        return F.struct(F.coalesce(F.size(value), F.lit(-1)), items)
    if isinstance(kind, StructType):
        return F.struct(value.isNull(), *[_comparable(value.getField(f.name), f.dataType) for f in kind.fields])
    return F.struct(value.isNull(), value)


def row_key(df: DataFrame) -> Column:
    """The first column, which identifies the rows of a table; it has to be an integer."""
    first = df.schema.fields[0]
    if not isinstance(first.dataType, IntegralType):
        raise TypeError(f"rows are identified by the first column, and {first.name!r} is not an integer")
    return F.col(first.name).cast("bigint")


def changed_rows(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``(row_id, change)`` for every identifier whose rows differ: 'insert', 'delete' or 'update'.

    Two NULLs are equal.  Rows that share an identifier, NULL included, are
    compared together, in any order.  Only identifiers and a 64-bit hash of
    each row are shuffled, and rows of one identifier are summed up before.
    """
    if earlier.columns != later.columns:
        raise ValueError(f"the columns differ: {earlier.columns} and {later.columns}")

    def coded(df: DataFrame, side: int) -> DataFrame:
        code = F.xxhash64(*[_comparable(F.col(f.name), f.dataType) for f in df.schema.fields])
        rows = df.select(row_key(df).alias(ROW_ID), code.alias("code"))
        halves = F.shiftright("code", 32) * side, F.col("code").bitwiseAND(F.lit(0xFFFFFFFF)) * side
        return rows.select(ROW_ID, F.lit(side).alias("side"), halves[0].alias("high"), halves[1].alias("low"))

    found = coded(earlier, -1).unionAll(coded(later, 1)).groupBy(ROW_ID).agg(
        F.min("side").alias("first"), F.max("side").alias("last"),
        F.sum("side").alias("more"), F.sum("high").alias("high"), F.sum("low").alias("low"),
    )
    change = F.when(F.col("first") == 1, "insert").when(F.col("last") == -1, "delete")
    change = change.when((F.col("more") != 0) | (F.col("high") != 0) | (F.col("low") != 0), "update")
    return found.select(ROW_ID, change.alias(CHANGE)).where(F.col(CHANGE).isNotNull())


def new_rows(later: DataFrame, changes: DataFrame) -> DataFrame:
    """The full rows of ``later`` that ``changes`` inserts or updates."""
    wanted = changes.where(F.col(CHANGE) != "delete").select(F.col(ROW_ID).alias("__changed"))
    return later.join(wanted, row_key(later).eqNullSafe(F.col("__changed")), "left_semi")


def apply_changes(earlier: DataFrame, changes: DataFrame, rows: DataFrame) -> DataFrame:
    """``earlier`` without the identifiers in ``changes``, and with the new ``rows``."""
    gone = changes.select(F.col(ROW_ID).alias("__changed"))
    return earlier.join(gone, row_key(earlier).eqNullSafe(F.col("__changed")), "left_anti").unionByName(rows)
