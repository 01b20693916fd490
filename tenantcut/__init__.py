"""Split a shared multi-tenant relational snapshot into one dataset per tenant.

Each table declares how its rows reach their owning tenant through foreign-key
hops.  A row is dropped from a tenant's copy only when its path provably ends at
another tenant; rows with NULL or dangling links are shared by every tenant.
All work is expressed with DataFrame joins, projections and aggregates, so
Catalyst plans it and the input is never modified.
"""

from tenantcut.operators.ownership import Hop, foreign_keys, owner_names
from tenantcut.operators.tenants import (
    TenantInfo,
    UnknownTenantError,
    foreign_tenants,
    resolve_tenant,
    tenant_names,
)
from tenantcut.plans.manifest import (
    APP_NAME,
    Assign,
    DeleteWhere,
    Empty,
    Manifest,
    OverrideSettings,
    Prune,
    PruneByChildren,
    PruneByEntitlement,
    Reference,
    Rehome,
    Remap,
)
from tenantcut.plans.split import split_all, split_tenant
from tenantcut.sources.snapshot import read_snapshot, validate_snapshot

__all__ = [
    "APP_NAME",
    "Assign",
    "DeleteWhere",
    "Empty",
    "Hop",
    "Manifest",
    "OverrideSettings",
    "Prune",
    "PruneByChildren",
    "PruneByEntitlement",
    "Reference",
    "Rehome",
    "Remap",
    "TenantInfo",
    "UnknownTenantError",
    "foreign_keys",
    "foreign_tenants",
    "owner_names",
    "read_snapshot",
    "resolve_tenant",
    "split_all",
    "split_tenant",
    "tenant_names",
    "validate_snapshot",
]
