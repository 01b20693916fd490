"""Storing the rows that tenants share once, instead of once in every tenant's copy.

A stored row belongs to one tenant, which ``tenant`` names, or it is shared:
then ``tenant`` is NULL and ``_not_for`` lists the tenants that do not have it
or see it with values of their own.  Stored rows therefore follow the size of
the input, however many tenants there are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The tenants without a shared row; NULL in rows that belong to one tenant.
NOT_FOR = "_not_for"
NAMES = "array<string>"


def copied(stored: DataFrame, tenants: Iterable[str]) -> DataFrame:
    """The rows that each of ``tenants`` has, from rows with ``tenant`` and ``_not_for``.

    Folders cannot tell an empty tenant name from NULL, so a row without a
    tenant that is not shared belongs to the tenant with the empty name.
    """
    names = list(tenants)
    asked = F.array(*[F.lit(t) for t in names]).cast(NAMES)
    own = F.array(F.coalesce("tenant", F.lit("")))
    holders = F.when(F.col(NOT_FOR).isNotNull(), F.array_except(asked, NOT_FOR)).otherwise(F.array_intersect(own, asked))
    return stored.select(F.explode(holders).alias("tenant"), *[c for c in stored.columns if c not in ("tenant", NOT_FOR)])
