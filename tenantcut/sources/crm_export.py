"""The complete CRM database from a snapshot folder with the four files of the CRM's bulk export.

The export gathers the 61 tables beyond the snapshot in four files.  A file's
``row_id`` numbers its rows, ``table_name`` says which table a row belongs to,
and the other columns are those of all its tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantcut.plans.parallel import run_all
from tenantcut.presets.retail_crm import SNAPSHOT_TABLES
from tenantcut.sources.snapshot import SnapshotError, read_snapshot, write_table

PRICES = "id name price valid_from valid_to"
PRICE_LINKS = "rule_id franchise_type"
STOCK_TAKE_LINES = "id revision_id goods_id expected found"
OFFICE_SETTINGS = "id department_id name value"

# File -> table -> the table's own columns.
EXPORT = {
    "crm_catalogues": {
        "franchisetypes": "id type",
        "cities": "id city",
        "cldiameters": "id size",
        "clradiuses": "id size",
        "orderspaymentssubtypes": "id name",
        "package_order_categories": "id name",
        "franchisestypes_packageordercategories": "category_id franchise_type",
        "suppliers_integration_settings": "id supplier endpoint",
        "wholesale_clients": "id name discount_pct",
        "innersettings": "id name value",
        "servicestypes": "id franchise_id name price",
        "servicestypes_groups": "group_id servicetype",
    },
    "crm_stock": {
        "goods": "id location category title cost received_at",
        "accessories": "id maker material",
        "glasses": "id maker frame",
        "lenses": "id maker coating",
        "sunglasses": "id maker tint",
        "supplies": "id department user_id supplier created_at total",
        "cancellations": "id department created_at reason",
        "cancellationsgoods": "id cancellation_id goods_id quantity",
        "revisions": "id department started_at status",
        "revisionscomments": "id revision_id created_at body",
        "revisionsusers": "id revision_id user_id",
        "revisionsgoods": STOCK_TAKE_LINES,
        "revisionsaccessories": STOCK_TAKE_LINES,
        "revisionsglasses": STOCK_TAKE_LINES,
        "revisionslenses": STOCK_TAKE_LINES,
        "revisionssunglasses": STOCK_TAKE_LINES,
        "orderstosuppliers": "id department_id supplier created_at status",
        "orderstosupplierscomments": "id ordertosupplier_id user_id created_at body",
        "orderstosuppliersgoods": "id ordertosupplier_id goods_id quantity price",
    },
    "crm_order_parts": {
        "returns": "id order_id department created_at reason",
        "returnedgoods": "id return_id goods_id quantity",
        "servicesreturns": "id return_id service_id amount",
        "medicalchartinstances": "id order_id opened_at complaint",
        "orderspayments": "id order_id paid_at method amount",
        "orderspaymentssections": "id order_id payment_id title amount",
        "orderspaymentssubsections": "id order_id section_id amount",
        "orderscomments": "id order_id user_id created_at body",
        "ordersframes": "id order_id model price",
        "cancelledordersgoods": "id order_id goods_id quantity",
        "expectedlenses": "id order_id title expected_at",
        "expectedglasses": "id order_id title expected_at",
        "applieddiscounts": "id order_id discount_id percent",
    },
    "crm_offices": {
        "access_journal": "id department_id action happened_at",
        "versions_browsers": "id department_id browser version",
        "registry_records_settings": OFFICE_SETTINGS,
        "departmentssettings": OFFICE_SETTINGS,
        "legalentityrules": OFFICE_SETTINGS,
        "discounts": "id franchise name percent",
        "discountsdepartments": "id discount_id department_id",
        "discountsdetalizations": "id common_discount category percent",
        "newsdepartments": "news_id department_id",
        "newsusers": "news_id user_id",
        "legalentitiesdepartments": "legalentity_id department_id",
        "accessoriesprices": PRICES,
        "glassesprices": PRICES,
        "sunglassesprices": PRICES,
        "franchisestypes_accessoriesprices": PRICE_LINKS,
        "franchisestypes_glassesprices": PRICE_LINKS,
        "franchisestypes_sunglassesprices": PRICE_LINKS,
    },
}


# Exported table -> the file that holds it.
FILE_OF = {table: file for file, tables in EXPORT.items() for table in tables}


def _named(files: Mapping[str, DataFrame], names: Iterable[str], row_ids: bool) -> dict[str, DataFrame]:
    found = {}
    for name in names:
        file = FILE_OF[name]
        own = EXPORT[file][name].split()
        found[name] = files[file].where(F.col("table_name") == name).select(*(["row_id"] if row_ids else []), *own)
    return found


def read_crm_export(
    spark: SparkSession, root: str, names: Iterable[str] | None = None, row_ids: bool = False, unpack_to: str | None = None
) -> dict[str, DataFrame]:
    """The named tables of the complete database, by default all 73; opens only the files that hold them.

    ``row_ids`` puts the export's ``row_id`` before the columns of exported
    tables, for reports that name their rows.  With ``unpack_to``, a new
    folder, every file is first split into one partition per table, in a single
    pass; tables are then read from their partitions instead of the whole file
    each.  Do that when many tables of a file are needed.
    """
    names = [*SNAPSHOT_TABLES, *FILE_OF] if names is None else list(names)
    single = read_snapshot(spark, root, [n for n in names if n not in FILE_OF])
    exported = [n for n in names if n in FILE_OF]
    files = read_snapshot(spark, root, dict.fromkeys(FILE_OF[n] for n in exported))
    if unpack_to is not None:
        files = unpack(files, unpack_to)
    return single | _named(files, exported, row_ids)


def unpack(files: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Each export file written as one partition per table, and read back."""

    def each(name: str) -> DataFrame:
        df, path = files[name], f"{out_dir}/{name}"
        write_table(df, path, partition_by="table_name")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return dict(zip(files, run_all(lambda n=n: each(n) for n in files), strict=True))


def has_crm_export(spark: SparkSession, root: str) -> bool:
    """Whether the tables beyond the snapshot come as the bulk export rather than one by one."""
    try:
        read_snapshot(spark, root, EXPORT)
    except SnapshotError:
        return False
    return True
