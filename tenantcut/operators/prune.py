"""Row removal by ownership: anti joins against key sets.

Every prune deletes what is provably foreign instead of selecting what is
ours, so rows whose links are NULL or dangling stay.  Key sets are lazy
DataFrames; Spark chooses a broadcast hash join when its size estimate allows
and a sort-merge join otherwise, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantcut.functions.columns import predicate
from tenantcut.operators.keysets import BLOCK, as_keys, key_match
from tenantcut.operators.ownership import KEY


def prune(df: DataFrame, column: str, keys: DataFrame, only_if: Column | str | None = None) -> DataFrame:
    """Drop rows whose ``column`` is in ``keys`` (and, if given, ``only_if`` is TRUE).

    ``only_if`` is an exemption guard evaluated on the row itself with SQL
    logic: where it is FALSE or NULL the row stays.  Duplicate keys change
    nothing and duplicate rows all stay or all go.
    """
    k = as_keys(keys)
    cond = key_match(df, column, k)
    if only_if is not None:
        cond = cond & predicate(only_if)
    return df.join(k, cond, "left_anti")


def prune_in_place(df: DataFrame, column: str, keys: DataFrame, only_if: Column | str | None = None) -> DataFrame:
    """:func:`prune` for a table that is stored in buckets of ``column``: the table is not shuffled.

    The join needs the bare column.  Rows without a reference always stay, so
    they pass beside the join and cannot pile up in one of its tasks.
    """
    k = as_keys(keys)
    if BLOCK in k.columns:  # sent to every task, so nothing is shuffled anyway
        return prune(df, column, k, only_if)
    cond = F.col(column) == F.col(KEY)
    if only_if is not None:
        cond = cond & predicate(only_if)
    linked = df.where(F.col(column).isNotNull()).join(k, cond, "left_anti")
    return linked.unionAll(df.where(F.col(column).isNull()))


def keep_only(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is in ``keys`` (a semi join)."""
    k = as_keys(keys)
    return df.join(k, key_match(df, column, k), "left_semi")


def parent_keys_of_children(children: DataFrame, child_key: str, child_column: str, keys: DataFrame) -> DataFrame:
    """Distinct parent ids that have at least one child whose ``child_column`` is in ``keys``."""
    return keep_only(children, child_column, keys).select(F.col(child_key).alias(KEY)).distinct()


def prune_by_children(
    df: DataFrame, key: str, children: DataFrame, child_key: str, child_column: str, keys: DataFrame
) -> DataFrame:
    """Drop a parent row when **any** of its children is foreign; childless parents stay."""
    return prune(df, key, parent_keys_of_children(children, child_key, child_column, keys))


def excluded_keys(links: DataFrame, link_key: str, type_column: str, ftype: str) -> DataFrame:
    """Distinct linked keys minus the keys linked to ``ftype`` (SQL ``EXCEPT``, not ``EXCEPT ALL``).

    A link with a NULL type counts as a link to another type.
    """
    if ftype is None:
        raise ValueError("franchise type must not be NULL")
    linked = links.select(F.col(link_key).alias(KEY))
    ours = links.where(F.col(type_column) == F.lit(ftype)).select(F.col(link_key).alias(KEY))
    return linked.subtract(ours)


def prune_by_entitlement(
    rules: DataFrame, links: DataFrame, ftype: str, key: str = "id", link_key: str = "rule_id",
    type_column: str = "franchise_type",
) -> tuple[DataFrame, DataFrame]:
    """Keep unlinked rules and rules linked to ``ftype``; the link table ends empty.

    Returns ``(kept_rules, emptied_links)``.
    """
    kept = prune(rules, key, excluded_keys(links, link_key, type_column, ftype))
    return kept, links.limit(0)
