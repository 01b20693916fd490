"""Named jobs over a CRM snapshot folder: one function per report or copy.

Every job takes ``(spark, snapshot_dir)`` and returns a DataFrame.  Jobs about
one tenant take the tenant name from ``tenant=``, else from the session
setting ``spark.tenantcut.tenant``, else :data:`EXAMPLE_TENANT`; the
application name likewise (``spark.tenantcut.app``, default: the tenant
name).  Jobs that write go to a new folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenantcut.jobs.runs import load, run_split_all, run_split_tenant, stored_counts, write_all_tenants_table
from tenantcut.operators.checks import find_orphans, table_counts
from tenantcut.operators.ownership import HI, KEY, LO, attach_owners, foreign_keys, owner_names, owners_by_children
from tenantcut.operators.prune import (
    excluded_keys,
    parent_keys_of_children,
    prune,
    prune_by_entitlement,
)
from tenantcut.operators.tenants import resolve_tenant
from tenantcut.operators.update import remap_references
from tenantcut.plans.split import split_all, split_tenant
from tenantcut.presets.retail_crm import (
    OFFICE,
    ORDER_PATH,
    SENTINEL_USERS,
    SNAPSHOT,
    SNAPSHOT_REFERENCES,
    SNAPSHOT_TABLES,
    SYSTEM_USER,
    USER_PATH,
    by_department,
    by_tenant,
    through,
)
from tenantcut.session import new_output_dir, setting

# The tenant a job works for when none is given.
EXAMPLE_TENANT = "Zarya Optics"

LENS_RULES = "lensesprices"
LENS_LINKS = "franchisestypes_lensesprices"
# Tables that refer to each other; none of them needs the tenant's type.
REFERRING_TABLES = [n for n in SNAPSHOT_TABLES if n not in ("franchise", LENS_RULES, LENS_LINKS)]


def chosen_tenant(spark: SparkSession, tenant: str | None) -> str:
    return tenant if tenant is not None else setting(spark, "tenant", EXAMPLE_TENANT)


def chosen_app(spark: SparkSession, tenant: str, app_name: str | None) -> str:
    return app_name if app_name is not None else setting(spark, "app", tenant)


def _tables(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    return load(spark, snapshot_dir, SNAPSHOT)


def _ftype(spark: SparkSession, tables, tenant: str | None, ftype: str | None) -> str:
    if ftype is not None:
        return ftype
    conf = setting(spark, "franchise_type")
    if conf is not None:
        return conf
    return resolve_tenant(tables["franchise"], chosen_tenant(spark, tenant)).require_type()


def _keys_as(keys: DataFrame, name: str) -> DataFrame:
    return keys.select(F.col(KEY).cast("bigint").alias(name))


# --------------------------------------------------------------------------- key sets


def foreign_tenants_query(spark, snapshot_dir, tenant=None):
    """Tenant rows named non-NULL and not exactly the tenant: ``id``."""
    t = _tables(spark, snapshot_dir)
    name = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant)).name
    return _keys_as(foreign_keys(t, by_tenant("franchise"), name), "id")


def foreign_departments_query(spark, snapshot_dir, tenant=None):
    """Departments of another tenant (workshops included): ``id, franchise``."""
    t = _tables(spark, snapshot_dir)
    name = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant)).name
    keys = foreign_keys(t, by_tenant("franchise"), name)
    return t["departments"].join(keys, F.col("franchise") == F.col(KEY), "left_semi").select("id", "franchise")


def foreign_orders_query(spark, snapshot_dir, tenant=None):
    """Orders placed in another tenant's department: ``id``."""
    t = _tables(spark, snapshot_dir)
    name = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant)).name
    return _keys_as(foreign_keys(t, ORDER_PATH, name), "id")


def foreign_users_query(spark, snapshot_dir, tenant=None):
    """Users working in another tenant's department, sentinels included: ``id``."""
    t = _tables(spark, snapshot_dir)
    name = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant)).name
    return _keys_as(foreign_keys(t, through("employee", "users", USER_PATH), name), "id")


def foreign_clients_query(spark, snapshot_dir, tenant=None):
    """Client cards tagged with another tenant, the anonymous client included: ``id``."""
    t = _tables(spark, snapshot_dir)
    name = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant)).name
    return _keys_as(foreign_keys(t, through("client_id", "client_cards", by_tenant("franchise")), name), "id")


def foreign_reevaluations_query(spark, snapshot_dir, tenant=None):
    """Distinct repricing ids with a line in another tenant's department: ``reeval_id``."""
    t = _tables(spark, snapshot_dir)
    name = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant)).name
    keys = foreign_keys(t, by_department("dept_id"), name)
    return _keys_as(parent_keys_of_children(t["reevaluationgoods"], "reeval_id", "dept_id", keys), "reeval_id")


# --------------------------------------------------------------------------- price rules


def linked_price_rules_query(spark, snapshot_dir):
    """Rule ids carrying entitlement links and their link-row counts: ``rule_id, links``."""
    t = _tables(spark, snapshot_dir)
    return t[LENS_LINKS].groupBy("rule_id").agg(F.count(F.lit(1)).alias("links"))


def excluded_price_rules_query(spark, snapshot_dir, ftype=None, tenant=None):
    """Rules linked to some types but not to the given one: ``rule_id``."""
    t = _tables(spark, snapshot_dir)
    f = _ftype(spark, t, tenant, ftype)
    return _keys_as(excluded_keys(t[LENS_LINKS], "rule_id", "franchise_type", f), "rule_id")


def prune_price_rules_query(spark, snapshot_dir, ftype=None, tenant=None):
    """The lens price rules a tenant of the given type keeps."""
    t = _tables(spark, snapshot_dir)
    f = _ftype(spark, t, tenant, ftype)
    kept, _ = prune_by_entitlement(t[LENS_RULES], t[LENS_LINKS], f)
    return kept


def price_rules_by_type_query(spark, snapshot_dir):
    """Kept lens price rules for every non-NULL tenant type: ``franchise_type`` plus the rule."""
    t = _tables(spark, snapshot_dir)
    types = sorted(
        r[0] for r in t["franchise"].where(F.col("type").isNotNull()).select("type").distinct().collect()
    )
    rules = t[LENS_RULES]
    stats = t[LENS_LINKS].groupBy(F.col("rule_id").alias("__rid")).agg(
        F.collect_set("franchise_type").alias("__types")
    )
    all_types = F.array(*[F.lit(x) for x in types]) if types else F.array().cast("array<string>")
    targets = F.when(F.col("__rid").isNull(), all_types).otherwise(
        F.filter(all_types, lambda x: F.array_contains(F.col("__types"), x))
    )
    return (
        rules.join(stats, F.col("id") == F.col("__rid"), "left")
        .withColumn("franchise_type", F.explode(targets))
        .select("franchise_type", *rules.columns)
    )


# --------------------------------------------------------------------------- tenant lookups


def tenant_lookup_query(spark, snapshot_dir, tenant=None):
    """The tenant's own rows: ``id, type``; fails on an unknown name."""
    t = _tables(spark, snapshot_dir)
    name = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant)).name
    return t["franchise"].where(F.col("name") == F.lit(name)).select("id", "type")


def tenant_home_office_query(spark, snapshot_dir, tenant=None):
    """The tenant's offices, candidates for the sentinel users' department: ``id``."""
    t = _tables(spark, snapshot_dir)
    info = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant))
    return t["departments"].where(
        (F.col("department_type") == F.lit(OFFICE)) & F.col("franchise").isin(list(info.ids))
    ).select("id")


def tenant_home_offices_query(spark, snapshot_dir):
    """Offices per tenant name, zero included: ``tenant, offices``."""
    t = _tables(spark, snapshot_dir)
    names = t["franchise"].where(F.col("name").isNotNull()).select(F.col("id").alias("__tid"), F.col("name").alias("tenant"))
    offices = t["departments"].where(F.col("department_type") == F.lit(OFFICE)).select(F.col("franchise").alias("__fid"))
    per_row = names.join(offices, F.col("__tid") == F.col("__fid"), "left")
    return per_row.groupBy("tenant").agg(F.count("__fid").alias("offices"))


def rehome_sentinels_query(spark, snapshot_dir, tenant=None, app_name=None):
    """The sentinel users with the department they get in the tenant's copy."""
    copy = tenant_copy(spark, snapshot_dir, "users", tenant, app_name)
    return copy.where(F.col("id").isin(list(SENTINEL_USERS))).select("id", "department_id")


# --------------------------------------------------------------------------- single-table prunes


def prune_services_by_order_query(spark, snapshot_dir, tenant=None):
    """Order lines kept by the tenant: lines of foreign orders go, nothing else changes."""
    t = _tables(spark, snapshot_dir)
    name = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant)).name
    return prune(t["services"], "order_id", foreign_keys(t, ORDER_PATH, name))


def remap_service_employees_query(spark, snapshot_dir, tenant=None):
    """Every order line, with foreign staff replaced by the system user."""
    t = _tables(spark, snapshot_dir)
    name = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant)).name
    keys = foreign_keys(t, through("employee", "users", USER_PATH), name)
    return remap_references(t["services"], "employee", keys, SYSTEM_USER, "employee IS NOT NULL")


def remapped_user_references_query(spark, snapshot_dir, tenant=None):
    """Per foreign user, the kept order lines handed to the system user: ``user_id, rows``."""
    t = _tables(spark, snapshot_dir)
    name = resolve_tenant(t["franchise"], chosen_tenant(spark, tenant)).name
    kept = prune(t["services"], "order_id", foreign_keys(t, ORDER_PATH, name))
    users = foreign_keys(t, through("employee", "users", USER_PATH), name).distinct()
    lines = kept.where(F.col("employee") != F.lit(SYSTEM_USER)).join(
        users, F.col("employee") == F.col(KEY), "left_semi"
    )
    return lines.groupBy(F.col("employee").cast("bigint").alias("user_id")).agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- tenant copies


def tenant_copy(spark, snapshot_dir, table, tenant=None, app_name=None) -> DataFrame:
    """One table of the tenant's copy."""
    t = _tables(spark, snapshot_dir)
    name = chosen_tenant(spark, tenant)
    return split_tenant(t, SNAPSHOT, name, chosen_app(spark, name, app_name), names=[table]).tables[table]


def tenant_franchise(spark, snapshot_dir, tenant=None, app_name=None):
    """The tenant table of the copy: always empty."""
    return tenant_copy(spark, snapshot_dir, "franchise", tenant, app_name)


def tenant_departments(spark, snapshot_dir, tenant=None, app_name=None):
    """Departments kept by the tenant (foreign workshops stay), tenant link cleared."""
    return tenant_copy(spark, snapshot_dir, "departments", tenant, app_name)


def tenant_users(spark, snapshot_dir, tenant=None, app_name=None):
    """Staff kept by the tenant; sentinels stay and move to an own office."""
    return tenant_copy(spark, snapshot_dir, "users", tenant, app_name)


def tenant_client_cards(spark, snapshot_dir, tenant=None, app_name=None):
    """Clients kept by the tenant; the anonymous client stays; tenant link cleared."""
    return tenant_copy(spark, snapshot_dir, "client_cards", tenant, app_name)


def tenant_client_notes(spark, snapshot_dir, tenant=None, app_name=None):
    """Client notes kept by the tenant."""
    return tenant_copy(spark, snapshot_dir, "client_notes", tenant, app_name)


def tenant_shop_orders(spark, snapshot_dir, tenant=None, app_name=None):
    """Orders kept by the tenant."""
    return tenant_copy(spark, snapshot_dir, "shop_orders", tenant, app_name)


def tenant_prescriptions(spark, snapshot_dir, tenant=None, app_name=None):
    """Prescriptions kept by the tenant, judged by their order in the input."""
    return tenant_copy(spark, snapshot_dir, "prescriptions", tenant, app_name)


def tenant_services(spark, snapshot_dir, tenant=None, app_name=None):
    """Order lines kept by the tenant, foreign staff replaced by the system user."""
    return tenant_copy(spark, snapshot_dir, "services", tenant, app_name)


def tenant_reevaluation(spark, snapshot_dir, tenant=None, app_name=None):
    """Repricing headers kept by the tenant: none of their lines is foreign."""
    return tenant_copy(spark, snapshot_dir, "reevaluation", tenant, app_name)


def tenant_reevaluationgoods(spark, snapshot_dir, tenant=None, app_name=None):
    """Repricing lines kept by the tenant."""
    return tenant_copy(spark, snapshot_dir, "reevaluationgoods", tenant, app_name)


def tenant_franchisestypes_lensesprices(spark, snapshot_dir, tenant=None, app_name=None):
    """The entitlement links of the copy: always empty."""
    return tenant_copy(spark, snapshot_dir, LENS_LINKS, tenant, app_name)


def tenant_lensesprices(spark, snapshot_dir, tenant=None, app_name=None):
    """Lens price rules kept for the tenant's type."""
    return tenant_copy(spark, snapshot_dir, LENS_RULES, tenant, app_name)


def tenant_exempted_rows_query(spark, snapshot_dir, tenant=None, app_name=None):
    """Rows kept only through an exemption: ``table_name, row_id``."""
    t = _tables(spark, snapshot_dir)
    name = chosen_tenant(spark, tenant)
    return split_tenant(t, SNAPSHOT, name, chosen_app(spark, name, app_name), names=[]).exempted()


def tenant_value_changes_query(spark, snapshot_dir, tenant=None, app_name=None):
    """Every value the tenant's split changes in kept rows, old and new, as text."""
    t = _tables(spark, snapshot_dir)
    name = chosen_tenant(spark, tenant)
    return split_tenant(t, SNAPSHOT, name, chosen_app(spark, name, app_name), names=[]).changes()


def tenant_orphans_query(spark, snapshot_dir, tenant=None, app_name=None):
    """Kept rows whose non-NULL reference finds no kept target row."""
    t = _tables(spark, snapshot_dir)
    name = chosen_tenant(spark, tenant)
    copy = split_tenant(t, SNAPSHOT, name, chosen_app(spark, name, app_name), names=REFERRING_TABLES)
    return find_orphans(copy.tables, SNAPSHOT.references)


def snapshot_dangling_references_query(spark, snapshot_dir):
    """Input rows whose non-NULL reference names no row of its target table."""
    return find_orphans(_tables(spark, snapshot_dir), SNAPSHOT_REFERENCES)


def read_snapshot_query(spark, snapshot_dir):
    """Validate the snapshot and count each table's rows: ``table_name, rows``."""
    return table_counts(_tables(spark, snapshot_dir), SNAPSHOT_TABLES)


# --------------------------------------------------------------------------- all tenants


def order_owners_query(spark, snapshot_dir):
    """Every order's owning tenant name, or NULL when shared: ``id, owner, status``."""
    t = _tables(spark, snapshot_dir)
    owners = owner_names(t, by_department("department"), unique=SNAPSHOT.unique_keys)
    return _owner_status(attach_owners(t["shop_orders"], "department", owners, LO, HI))


def reevaluation_owners_query(spark, snapshot_dir):
    """Each repricing header's owner from its lines: ``id, owner, status``."""
    t = _tables(spark, snapshot_dir)
    owners = owners_by_children(t["reevaluationgoods"], "reeval_id", "dept_id", owner_names(t, by_department("dept_id"), unique=SNAPSHOT.unique_keys))
    return _owner_status(attach_owners(t["reevaluation"], "id", owners, LO, HI))


def _owner_status(df: DataFrame) -> DataFrame:
    status = (
        F.when(F.col(LO).isNull(), F.lit("shared"))
        .when(F.col(LO) == F.col(HI), F.lit("owned"))
        .otherwise(F.lit("conflict"))
    )
    owner = F.when(F.col(LO) == F.col(HI), F.col(LO))
    return df.select("id", owner.alias("owner"), status.alias("status"))


def cross_tenant_repricings_query(spark, snapshot_dir):
    """Repricings with lines in two or more tenants: ``reeval_id, tenant, lines``."""
    t = _tables(spark, snapshot_dir)
    owners = owner_names(t, by_department("dept_id"), unique=SNAPSHOT.unique_keys)
    lines = attach_owners(t["reevaluationgoods"], "dept_id", owners, LO, HI).where(F.col(LO).isNotNull())
    per_name = lines.groupBy("reeval_id", F.col(LO).alias("tenant")).agg(F.count(F.lit(1)).alias("lines"))
    names_per_id = F.count(F.lit(1)).over(Window.partitionBy("reeval_id"))
    return per_name.withColumn("__n", names_per_id).where(F.col("__n") >= 2).select("reeval_id", "tenant", "lines")


def tenant_share_summary_query(spark, snapshot_dir):
    """Per table: rows kept by every tenant, by exactly one, and by none."""
    t = _tables(spark, snapshot_dir)
    names = [n for n in SNAPSHOT_TABLES if n not in ("franchise", LENS_RULES, LENS_LINKS)]
    return split_all(t, SNAPSHOT, names=names, reuse=True).share_summary(names)


def all_tenants_copy(spark, snapshot_dir, table, out_dir=None) -> DataFrame:
    """One table for every tenant name, written partitioned by tenant and read back."""
    t = _tables(spark, snapshot_dir)
    out = out_dir or new_output_dir(spark, f"all-tenants-{table}")
    return write_all_tenants_table(spark, t, SNAPSHOT, table, out)


def all_tenants_departments(spark, snapshot_dir):
    """Every tenant's copy of departments."""
    return all_tenants_copy(spark, snapshot_dir, "departments")


def all_tenants_users(spark, snapshot_dir):
    """Every tenant's copy of users (application name = tenant name)."""
    return all_tenants_copy(spark, snapshot_dir, "users")


def all_tenants_client_cards(spark, snapshot_dir):
    """Every tenant's copy of client_cards."""
    return all_tenants_copy(spark, snapshot_dir, "client_cards")


def all_tenants_client_notes(spark, snapshot_dir):
    """Every tenant's copy of client_notes."""
    return all_tenants_copy(spark, snapshot_dir, "client_notes")


def all_tenants_shop_orders(spark, snapshot_dir):
    """Every tenant's copy of shop_orders."""
    return all_tenants_copy(spark, snapshot_dir, "shop_orders")


def all_tenants_prescriptions(spark, snapshot_dir):
    """Every tenant's copy of prescriptions."""
    return all_tenants_copy(spark, snapshot_dir, "prescriptions")


def all_tenants_services(spark, snapshot_dir):
    """Every tenant's copy of services, with per-tenant staff reassignment."""
    return all_tenants_copy(spark, snapshot_dir, "services")


def all_tenants_reevaluation(spark, snapshot_dir):
    """Every tenant's copy of reevaluation; conflicting headers go to nobody."""
    return all_tenants_copy(spark, snapshot_dir, "reevaluation")


def all_tenants_reevaluationgoods(spark, snapshot_dir):
    """Every tenant's copy of reevaluationgoods."""
    return all_tenants_copy(spark, snapshot_dir, "reevaluationgoods")


def all_tenants_orphans_query(spark, snapshot_dir):
    """Per tenant name, kept rows whose non-NULL reference finds no kept target row of that tenant."""
    t = _tables(spark, snapshot_dir)
    return split_all(t, SNAPSHOT, names=REFERRING_TABLES, reuse=True).orphans()


# --------------------------------------------------------------------------- runs


def split_tenant_query(spark, snapshot_dir, tenant=None, app_name=None, out_dir=None):
    """Write the tenant's whole copy to a new folder; return rows before and after per table."""
    name = chosen_tenant(spark, tenant)
    out = out_dir or new_output_dir(spark, "split-tenant")
    return run_split_tenant(spark, snapshot_dir, SNAPSHOT, name, chosen_app(spark, name, app_name), out)


def split_all_query(spark, snapshot_dir, tenants=None, app_names=None, out_dir=None):
    """Write many tenants' copies in one job; return rows left per tenant and table.

    ``tenants`` defaults to every tenant name whose type is known.
    """
    out = out_dir or new_output_dir(spark, "split-all")
    return run_split_all(spark, snapshot_dir, SNAPSHOT, tenants, app_names, out)


def split_all_sharing_rows_query(spark, snapshot_dir, out_dir=None):
    """Write every typed tenant's copy with shared rows stored once; return how many rows that saves per table.

    ``copied_rows`` counts the rows of all copies together, ``stored_rows`` what is stored for them.
    """
    out = out_dir or new_output_dir(spark, "split-all-sharing")
    run_split_all(spark, snapshot_dir, SNAPSHOT, None, None, out, share_rows=True)
    return stored_counts(spark, out)
