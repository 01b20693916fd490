"""Jobs over the complete CRM database: the twelve snapshot tables and the 61 of the CRM's bulk export.

Every job takes ``(spark, folder)`` and, by keyword, the tenant and the
application name (defaults as in :mod:`tenantcut.jobs.queries`).  Jobs about a
few tables open only the files that hold them and what judges them; jobs about
the whole database split each export file into its tables first, in one pass.
Prunes of several tables report the rows they keep as ``(table_name, row_id)``,
where ``row_id`` is the export's number of the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantcut.jobs.queries import chosen_app, chosen_tenant
from tenantcut.jobs.runs import check_target, load, write_all_tenants, write_tenant_copy
from tenantcut.operators.checks import audit_counts, find_orphans_at_once, measured_rows, unmatched
from tenantcut.operators.ownership import KEY, lookup_of
from tenantcut.plans.manifest import FILTERS, Manifest, Prune
from tenantcut.plans.split import AppNames, split_all, split_tenant
from tenantcut.presets.retail_crm import (
    DOCUMENT_LINES,
    EMPTIED_CATALOGUES,
    FULL,
    ORDER_DEPENDANTS,
    PRODUCT_SUBTYPES,
    references_by_name,
)
from tenantcut.session import new_output_dir, scratch_dir
from tenantcut.sources.buckets import bucket_columns, store_snapshot
from tenantcut.sources.crm_export import has_crm_export, read_crm_export

STOCK_DOCUMENTS = ("revisions", "cancellations", "orderstosuppliers") + tuple(
    t for t, (_, parent, _) in DOCUMENT_LINES.items() if parent in ("revisions", "cancellations", "orderstosuppliers")
)
RETURNS = ("returns", "returnedgoods", "servicesreturns")
DISCOUNTS = ("discounts", "discountsdepartments", "discountsdetalizations")
SERVICE_TYPES = ("servicestypes", "servicestypes_groups")
NEWS = ("newsdepartments", "newsusers")
TENANCY_TABLES = EMPTIED_CATALOGUES + ("franchise", "franchisetypes")

# Tables that hold money, and the column that is summed for the control totals.
AMOUNTS = {
    "shop_orders": "total",
    "supplies": "total",
    "services": "price",
    "ordersframes": "price",
    "orderstosuppliersgoods": "price",
    "orderspayments": "amount",
    "orderspaymentssections": "amount",
    "orderspaymentssubsections": "amount",
    "servicesreturns": "amount",
    "goods": "cost",
}
MONEY = "decimal(24,2)"


# --------------------------------------------------------------------------- a few tables


def copies(
    spark: SparkSession, folder: str, names: Iterable[str], tenant: str | None, app_name: str | None, row_ids: bool = True
) -> dict[str, DataFrame]:
    """The tenant's copies of the named tables."""
    part = FULL.part(names)
    tables = read_crm_export(spark, folder, part.input_tables(), row_ids)
    name = chosen_tenant(spark, tenant)
    return split_tenant(tables, part, name, chosen_app(spark, name, app_name), names=part.tables).tables


def kept_rows(copied: Mapping[str, DataFrame], *shown: str) -> DataFrame:
    """``(table_name, row_id)`` for every row of the given copies, and the columns ``shown`` of the tables that have them."""

    def each(name: str, df: DataFrame) -> DataFrame:
        more = [F.col(c).cast("bigint").alias(c) if c in df.columns else F.lit(None).cast("bigint").alias(c) for c in shown]
        return df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("bigint").alias("row_id"), *more)

    return reduce(DataFrame.unionByName, [each(n, df) for n, df in copied.items()])


def prune_product_subtypes(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """Subtype rows kept: those whose goods row (same id) is not in a foreign department."""
    return kept_rows(copies(spark, folder, PRODUCT_SUBTYPES, tenant, app_name))


def prune_returns(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """Returns kept by their order, return lines kept by their return's own department."""
    return kept_rows(copies(spark, folder, RETURNS, tenant, app_name))


def prune_discounts(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """Discounts and their links kept, with the cleared tenant column ``franchise``."""
    return kept_rows(copies(spark, folder, DISCOUNTS, tenant, app_name), "franchise")


def prune_service_types(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """Service types and their group links kept, with the cleared tenant column ``franchise_id``."""
    return kept_rows(copies(spark, folder, SERVICE_TYPES, tenant, app_name), "franchise_id")


def prune_news_recipients(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """News links kept: neither the department nor the user's department is foreign."""
    return kept_rows(copies(spark, folder, NEWS, tenant, app_name))


def prune_stock_documents(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """Stock-takes, write-offs and supplier orders with all their lines and comments, as kept."""
    return kept_rows(copies(spark, folder, STOCK_DOCUMENTS, tenant, app_name))


def empty_catalogue_tables(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """Rows before and after for the nine tables the target application does not use."""
    tables = read_crm_export(spark, folder, TENANCY_TABLES)
    return audit_counts(tables, copies(spark, folder, TENANCY_TABLES, tenant, app_name))


def override_settings(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """The settings table with the application's franchise switches turned off."""
    return copies(spark, folder, ["innersettings"], tenant, app_name, row_ids=False)["innersettings"]


def delete_city_rows(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """The city list without its Moscow rows; NULL cities stay."""
    return copies(spark, folder, ["cities"], tenant, app_name, row_ids=False)["cities"]


# --------------------------------------------------------------------------- the whole database


def whole_database(
    spark: SparkSession, folder: str, stored_as: Mapping[str, str] | None = None, row_ids: bool = False
) -> dict[str, DataFrame]:
    """All 73 tables, from the bulk export where there is one, else from a table or file for each."""
    if not has_crm_export(spark, folder):
        return load(spark, folder, FULL, stored_as=stored_as)
    return read_crm_export(spark, folder, row_ids=row_ids, unpack_to=scratch_dir(spark, "crm-export"))


def full_manifest(tables: Mapping[str, DataFrame]) -> Manifest:
    """The full manifest with every reference between ``tables``, so that reports of orphans are complete."""
    return replace(FULL, references=tuple(references_by_name({t: df.columns for t, df in tables.items()})))


def full_migration(spark, folder, tenant=None, app_name=None, out_dir=None, stored_as=None) -> DataFrame:
    """Write one tenant's copy of all 73 tables to a new folder; return rows before and after per table."""
    out = out_dir or new_output_dir(spark, "full-crm")
    check_target(folder, out)
    tables, name = whole_database(spark, folder, stored_as), chosen_tenant(spark, tenant)
    buckets = bucket_columns(spark, folder, list(tables), stored_as)
    return write_tenant_copy(spark, tables, full_manifest(tables), name, chosen_app(spark, name, app_name), out, buckets)


def store_by_order(spark, folder, database: str, buckets: int, stored_as=None) -> None:
    """Store all 73 tables in a database of the catalogue, those that belong to an order in buckets of it.

    Later runs on ``catalog:<database>`` prune the 13 tables of order lines and
    payments without shuffling them.
    """
    by_order = {"shop_orders": "id", **dict.fromkeys(ORDER_DEPENDANTS, "order_id")}
    store_snapshot(spark, whole_database(spark, folder, stored_as), database, by_order, buckets)


def full_split_all(
    spark, folder, tenants: Sequence[str] | None = None, app_names: AppNames = None, out_dir=None, stored_as=None, share_rows=False
) -> DataFrame:
    """Write many tenants' copies of all 73 tables in one job; return rows left per tenant and table."""
    out = out_dir or new_output_dir(spark, "full-crm-all")
    check_target(folder, out)
    tables = whole_database(spark, folder, stored_as)
    return write_all_tenants(spark, tables, full_manifest(tables), tenants, app_names, out, share_rows)


def full_value_changes(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """Every value the whole migration changes in rows it keeps, reset settings included, old and new as text."""
    name = chosen_tenant(spark, tenant)
    tables = read_crm_export(spark, folder, row_ids=True)
    return split_tenant(tables, FULL, name, chosen_app(spark, name, app_name), names=[]).changes()


def full_orphans(spark, folder, tenant=None, app_name=None) -> DataFrame:
    """Kept rows of the whole migration that a database with foreign keys would reject."""
    name = chosen_tenant(spark, tenant)
    tables = whole_database(spark, folder, row_ids=True)
    references = references_by_name({t: df.columns for t, df in tables.items()})
    needed = dict.fromkeys([r.table for r in references] + [r.target for r in references])
    copy = split_tenant(tables, FULL, name, chosen_app(spark, name, app_name), names=needed, reuse=True)
    # A copy has no more rows than its input, which is quick to count.
    return find_orphans_at_once(copy.tables, references, at_most=measured_rows(tables, {r.target for r in references}))


def full_crm_control_totals(spark, folder) -> DataFrame:
    """Money in every tenant's copy next to that of the shared database, for sign-off before a cut-over.

    Per tenant and table of :data:`AMOUNTS`: the sum over the input, over the
    rows the tenant keeps, and over the rows that every tenant keeps.  Each
    table is summed once by owner, not once per tenant.
    """
    part = FULL.part(AMOUNTS)
    part = replace(part, tables={n: tuple(s for s in steps if isinstance(s, FILTERS)) for n, steps in part.tables.items()})
    plan = split_all(read_crm_export(spark, folder, part.input_tables()), part, names=AMOUNTS, reuse=True).plan
    sums = []
    for name, column in AMOUNTS.items():
        rows, lo, hi, *_ = plan.bounds(name)
        by_owner = rows.groupBy(lo.alias("lo"), hi.alias("hi")).agg(F.sum(column).cast(MONEY).alias("amount"))
        sums.append(by_owner.select(F.lit(name).alias("table_name"), "lo", "hi", "amount"))

    def total(rows=None):
        amount = F.col("amount") if rows is None else F.when(rows, F.col("amount"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)

    shared = F.col("lo").isNull()
    kept = shared | (F.col("lo") == F.col("tenant")) & (F.col("hi") == F.col("tenant"))
    tenants = F.array(*[F.lit(t) for t in plan.targets])
    per_tenant = reduce(DataFrame.unionByName, sums).withColumn("tenant", F.explode(tenants)).groupBy("tenant", "table_name")
    found = per_tenant.agg(
        total().alias("input_amount"), total(kept).alias("kept_amount"),
        total(kept if len(plan.targets) == 1 else shared).alias("shared_amount"),
    )
    # Tables without rows have totals too.
    every = spark.createDataFrame([(t, n) for t in plan.targets for n in AMOUNTS], "tenant string, table_name string")
    amounts = [F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("input_amount", "kept_amount", "shared_amount")]
    return every.join(found, ["tenant", "table_name"], "left").select("tenant", "table_name", *amounts)


def full_crm_unowned_rows(spark, folder) -> DataFrame:
    """Rows that every tenant would receive because their path to an owner breaks, and where it breaks.

    ``reason`` is ``null`` (the path's first column is NULL), ``missing`` (it
    names no row) or ``broken later``.  Covers every table that is judged by a
    path of its own rows; emptied tables, price rules and repricings are not.
    """
    paths = {n: s.path for n, steps in FULL.tables.items() for s in steps if isinstance(s, Prune)}
    part = FULL.part(paths)
    tables = read_crm_export(spark, folder, part.input_tables(), row_ids=True, unpack_to=scratch_dir(spark, "crm-export"))
    plan = split_all(tables, part, names=paths, reuse=True).plan
    lookups = list({lookup_of(p): p for p in paths.values()}.items())
    code = {lookup: i for i, (lookup, _) in enumerate(lookups)}
    rows = measured_rows(tables, {p[0].table for p in paths.values()})

    links = [
        tables[n].select(
            F.lit(i).alias("path"), F.col(tables[n].columns[0]).cast("bigint").alias("row_id"),
            F.lit(code[lookup_of(p)]).alias("target"), F.col(p[0].column).cast("bigint").alias("link"),
        )
        for i, (n, p) in enumerate(paths.items())
    ]
    on = ["target", "link"]

    def keyed(df: DataFrame, key: str, i: int) -> DataFrame:
        return df.select(F.lit(i).alias("target"), F.col(key).cast("bigint").alias("link"))

    owned = [(keyed(plan.owners(p), KEY, i), rows[p[0].table]) for i, (_, p) in enumerate(lookups)]
    unowned = unmatched(reduce(DataFrame.unionByName, links), owned, on)
    known = reduce(DataFrame.unionByName, [keyed(tables[p[0].table], p[0].key, i) for i, (_, p) in enumerate(lookups)])
    told = unowned.join(known.distinct().withColumn("known", F.lit(True)), on, "left")
    reason = F.when(F.col("link").isNull(), "null").when(F.col("known").isNull(), "missing").otherwise("broken later")
    names = F.array(*[F.struct(F.lit(n).alias("table_name"), F.lit(p[0].column).alias("column_name")) for n, p in paths.items()])
    return told.withColumn("at", names[F.col("path")]).select("at.table_name", "row_id", "at.column_name", reason.alias("reason"))
