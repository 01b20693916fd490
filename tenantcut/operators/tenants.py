"""The tenant dimension: who is "us" and who is foreign.

Tenants are compared by exact name (binary string equality).  Several rows may
share the chosen name and all of them are ours; a row with a NULL name is never
foreign, because ``name <> T`` is NULL for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnknownTenantError(ValueError):
    """Raised before any work when no tenant row carries the requested name."""


class TenantTypeError(ValueError):
    """Raised when a step needs the tenant's type and every candidate is NULL."""


@dataclass(frozen=True)
class TenantInfo:
    """The rows of one tenant name, ordered by id."""

    name: str
    ids: tuple[int, ...]
    types: tuple[str | None, ...]

    @property
    def type(self) -> str | None:
        """The type of the lowest-id row that has one, else NULL."""
        return next((t for t in self.types if t is not None), None)

    def require_type(self) -> str:
        if self.type is None:
            raise TenantTypeError(f"tenant {self.name!r} has no type; price rules cannot be judged")
        return self.type


def foreign_tenants(franchise: DataFrame, tenant: str, key: str = "id", name: str = "name") -> DataFrame:
    """Tenant rows whose name is non-NULL and differs from ``tenant`` exactly."""
    return franchise.where(F.col(name) != F.lit(tenant)).select(key)


def own_tenants(franchise: DataFrame, tenant: str, key: str = "id", name: str = "name") -> DataFrame:
    """Tenant rows named exactly ``tenant``."""
    return franchise.where(F.col(name) == F.lit(tenant)).select(key)


def resolve_tenant(
    franchise: DataFrame, tenant: str, key: str = "id", name: str = "name", type_column: str = "type"
) -> TenantInfo:
    """Look up the rows named ``tenant``; fail clearly when there are none.

    Only the rows of one name reach the driver, so the lookup stays small
    whatever the size of the snapshot.
    """
    if tenant is None:
        raise UnknownTenantError("tenant name must not be NULL")
    rows = (
        franchise.where(F.col(name) == F.lit(tenant))
        .select(F.col(key).alias("id"), F.col(type_column).alias("type"))
        .orderBy("id")
        .collect()
    )
    if not rows:
        raise UnknownTenantError(f"no tenant row is named exactly {tenant!r}")
    return TenantInfo(tenant, tuple(r.id for r in rows), tuple(r.type for r in rows))


def tenant_names(franchise: DataFrame, name: str = "name") -> list[str]:
    """Distinct non-NULL tenant names, in binary order.

    The tenant table is a dimension (one row per franchise), so its names are
    brought to the driver to drive the per-tenant fan-out.
    """
    rows = franchise.where(F.col(name).isNotNull()).select(name).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


def tenant_types(
    franchise: DataFrame, key: str = "id", name: str = "name", type_column: str = "type"
) -> dict[str, str | None]:
    """Each tenant name's type, chosen as :attr:`TenantInfo.type` chooses it."""
    rows = (
        franchise.where(F.col(name).isNotNull())
        .groupBy(F.col(name).alias("name"))
        .agg(F.min_by(F.col(type_column), F.when(F.col(type_column).isNotNull(), F.col(key))).alias("type"))
        .collect()
    )
    return {r.name: r.type for r in rows}
