"""Sets of integer keys packed 64 to a row, so that they fit into every task.

A prune of a large table by a large key set would shuffle both.  Keys that a
database gives out one after another are neighbours, though: packed, they take
about one bit each, and joining them by broadcast leaves the large table where
it lies.  Keys without neighbours take a row each, so a packed set never has
more rows than the set itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantcut.functions.columns import reference_match, spread_reference
from tenantcut.operators.ownership import HI, KEY, LO

BLOCK = "__block"
BITS = "__bits"
#: Sets of at most so many keys are sent to every task as they are.
FEW_KEYS = 100_000
#: Packed sets of at most so many rows are sent to every task (about 100 MB).
BROADCAST_BLOCKS = 1_000_000


def pack_keys(keys: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, __block, __bits)``: the distinct non-NULL keys of the first column, 64 neighbours to a row."""
    found = keys.select(*by, F.col(keys.columns[0]).cast("bigint").alias(KEY)).where(F.col(KEY).isNotNull())
    bit = F.expr(f"shiftleft(1L, CAST({KEY} & 63 AS int))")
    return found.groupBy(*by, F.shiftright(KEY, 6).alias(BLOCK)).agg(F.bit_or(bit).alias(BITS))


def without_packed(df: DataFrame, column: str, packed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL or not among the packed keys with the same ``by``."""
    sets = packed.select(*[F.col(c).alias(f"__of_{c}") for c in by], BLOCK, BITS)
    listed = F.getbit(F.col(BITS), F.col(column).bitwiseAND(F.lit(63)).cast("int")) == 1
    same = [F.col(c) == F.col(f"__of_{c}") for c in by]
    return df.join(sets, [*same, F.shiftright(column, 6) == F.col(BLOCK), listed], "left_anti")


def _planes(names: Sequence[str]) -> dict[str, list[str]]:
    """The columns that hold each owner bound in a packed owner map, one for each binary digit of a name's number."""
    digits = range(len(names).bit_length())
    return {bound: [f"{bound}_{i}" for i in digits] for bound in (LO, HI)}


def pack_owners(owners: DataFrame, names: Sequence[str]) -> DataFrame:
    """An owner map ``(__key, __owner_lo, __owner_hi)`` with 64 neighbouring keys to a row.

    Owners are kept as their numbers in ``names``, digit by digit in columns of
    64 bits.  No key may come twice; ``__bits`` marks the keys that are there.
    """
    known = F.array(*[F.lit(n) for n in names])
    numbers = [F.array_position(known, F.col(bound)).alias(bound) for bound in (LO, HI)]
    found = owners.select(F.col(KEY).cast("bigint").alias(KEY), *numbers).where(F.col(KEY).isNotNull())
    place = f"CAST({KEY} & 63 AS int)"
    digits = [
        F.bit_or(F.expr(f"shiftleft(shiftright({bound}, {i}) & 1L, {place})")).alias(column)
        for bound, columns in _planes(names).items()
        for i, column in enumerate(columns)
    ]
    present = F.bit_or(F.expr(f"shiftleft(1L, {place})")).alias(BITS)
    return found.groupBy(F.shiftright(KEY, 6).alias(BLOCK)).agg(present, *digits)


def attach_packed_owners(df: DataFrame, column: str, packed: DataFrame, names: Sequence[str], lo: str, hi: str) -> DataFrame:
    """:func:`~tenantcut.operators.ownership.attach_owners` for a packed owner map."""
    reference = F.col(column).cast("bigint")
    place = reference.bitwiseAND(F.lit(63)).cast("int")
    known = F.array(*[F.lit(n) for n in names])

    def name(columns: Sequence[str]) -> Column:
        number = sum((F.shiftleft(F.getbit(F.col(c), place).cast("int"), i) for i, c in enumerate(columns)), F.lit(0))
        return F.get(known, number - 1)

    planes = _planes(names)
    joined = df.join(packed, F.shiftright(reference, 6) == F.col(BLOCK), "left")
    return joined.select(*df.columns, name(planes[LO]).alias(lo), name(planes[HI]).alias(hi))


def as_keys(keys: DataFrame) -> DataFrame:
    """A key set with the column names that :func:`key_match` expects; packed sets stay as they are."""
    first = keys.columns[0]
    return keys if first in (KEY, BLOCK) else keys.select(F.col(first).alias(KEY))


def key_match(df: DataFrame, column: str, keys: DataFrame) -> Column:
    """Join condition "``df.column`` is in ``keys``", for a plain or a packed key set."""
    if BLOCK not in keys.columns:
        return reference_match(df, column, KEY)
    reference = spread_reference(df, column).cast("bigint")
    listed = F.getbit(F.col(BITS), reference.bitwiseAND(F.lit(63)).cast("int")) == 1
    return (F.shiftright(reference, 6) == F.col(BLOCK)) & F.col(column).isNotNull() & listed
