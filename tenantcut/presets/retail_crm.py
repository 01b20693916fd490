"""The optical-retail CRM: how each of its tables reaches a franchise.

This is the only module that knows the CRM's table names, sentinel ids and
literal values.  ``SNAPSHOT`` covers the twelve tables of the shared CRM
snapshot (franchise, departments, staff, clients, orders and their
dependants, repricings, lens price rules).  The full migration, including the
catalogue, stock and news tables of the complete database, is ``FULL``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tenantcut.operators.checks import Reference
from tenantcut.operators.ownership import Hop
from tenantcut.plans.manifest import (
    APP_NAME,
    STRING,
    Assign,
    DeleteWhere,
    Empty,
    Manifest,
    OverrideSettings,
    Prune,
    PruneByChildren,
    PruneByEntitlement,
    Rehome,
    Remap,
)

# Sentinel rows that every tenant's copy keeps: the system user that inherits
# foreign staff's history, the default administrator and the anonymous client.
SYSTEM_USER = 1000000000
DEFAULT_ADMIN = 1000000001
ANONYMOUS_CLIENT = 1000000002
SENTINEL_USERS = (SYSTEM_USER, DEFAULT_ADMIN)

# Department types, as stored: an office (home of the sentinel users) and a
# workshop (owned by the distributor, kept by every tenant).
OFFICE = "Офис"
WORKSHOP = "Цех"

# The city row removed from the city list ("Moscow").
REMOVED_CITY = "Москва"

# Application settings switched off in every tenant's copy; values are text.
SETTINGS_OFF = {
    "hasFranchise": "false",
    "franchiseTypesMode": "false",
    "franchiseFixPrice": "false",
    "franchiseConsignation": "false",
    "lightVersion1": "false",
    "lightVersion1Depot": "false",
    "lightVersion1Doctor": "false",
    "packageGlassesOrder": "false",
    "onePageOrderClientSelection": "false",
    "onePageOrderExpectedGlassesMode": "false",
}

TENANT = Hop("franchise", "franchise")


def by_department(column: str, departments: str = "departments") -> tuple[Hop, ...]:
    """Path of a row owned through its own department column."""
    return (Hop(column, departments), TENANT)


def by_tenant(column: str) -> tuple[Hop, ...]:
    """Path of a row carrying the tenant id itself."""
    return (Hop(column, "franchise"),)


def through(column: str, parent: str, rest: tuple[Hop, ...]) -> tuple[Hop, ...]:
    """Path of a row owned through a parent row."""
    return (Hop(column, parent),) + rest


ORDER_PATH = through("order_id", "shop_orders", by_department("department"))
USER_PATH = by_department("department_id")

EMPTY_TABLES_SNAPSHOT = ("franchise", "franchisestypes_lensesprices")

# Snapshot table -> steps, in the order the migration applies them.
SNAPSHOT_STEPS = {
    "lensesprices": (PruneByEntitlement("franchisestypes_lensesprices"),),
    "franchisestypes_lensesprices": (Empty(),),
    "reevaluation": (PruneByChildren("reevaluationgoods", "reeval_id", by_department("dept_id")),),
    "reevaluationgoods": (Prune(by_department("dept_id")),),
    "services": (
        Prune(ORDER_PATH),
        Remap(through("employee", "users", USER_PATH), SYSTEM_USER, "employee IS NOT NULL"),
    ),
    "prescriptions": (Prune(ORDER_PATH),),
    "shop_orders": (Prune(by_department("department")),),
    "client_notes": (Prune(through("client_id", "client_cards", by_tenant("franchise"))),),
    "client_cards": (
        Prune(by_tenant("franchise"), only_if=f"id <> {ANONYMOUS_CLIENT}"),
        Assign({"franchise": None}),
    ),
    "users": (
        Prune(USER_PATH, only_if=f"id NOT IN ({SYSTEM_USER}, {DEFAULT_ADMIN})"),
        Assign({"datasource": APP_NAME}),
        Rehome(SENTINEL_USERS, "department_id", "departments", "franchise", where=f"department_type = '{OFFICE}'"),
        Assign({"can_login_without_certificate": True}),
    ),
    "departments": (
        Prune(by_tenant("franchise"), only_if=f"department_type <> '{WORKSHOP}'"),
        Assign({"franchise": None}),
    ),
    "franchise": (Empty(),),
}

# Foreign keys whose targets must survive in a tenant's copy.
COPY_REFERENCES = (
    Reference("services", "order_id", "shop_orders"),
    Reference("prescriptions", "order_id", "shop_orders"),
    Reference("shop_orders", "prescription_id", "prescriptions"),
    Reference("shop_orders", "department", "departments"),
    Reference("users", "department_id", "departments"),
    Reference("reevaluationgoods", "dept_id", "departments"),
    Reference("reevaluationgoods", "reeval_id", "reevaluation"),
    Reference("client_notes", "client_id", "client_cards"),
    Reference("services", "employee", "users"),
)

# Every foreign key of the snapshot, checked on the input before a split.
SNAPSHOT_REFERENCES = COPY_REFERENCES + (
    Reference("departments", "franchise", "franchise"),
    Reference("client_cards", "franchise", "franchise"),
    Reference("client_notes", "author_id", "users"),
    Reference("prescriptions", "doctor_id", "users"),
    Reference("reevaluation", "author_id", "users"),
    Reference("shop_orders", "client_id", "client_cards"),
    Reference("prescriptions", "client_id", "client_cards"),
    Reference("franchisestypes_lensesprices", "rule_id", "lensesprices"),
)

SNAPSHOT_TABLES = (
    "franchise",
    "departments",
    "users",
    "client_cards",
    "client_notes",
    "shop_orders",
    "prescriptions",
    "services",
    "reevaluation",
    "reevaluationgoods",
    "lensesprices",
    "franchisestypes_lensesprices",
)

# Primary keys of the snapshot: every table but the repricing lines and the
# entitlement links has a unique id.
SNAPSHOT_KEYS = frozenset(
    (t, "id") for t in SNAPSHOT_TABLES if t not in ("reevaluationgoods", "franchisestypes_lensesprices")
)

SNAPSHOT = Manifest(
    tables=SNAPSHOT_STEPS,
    unique_keys=SNAPSHOT_KEYS,
    columns={
        "franchise": {"type": STRING},
        "departments": {"department_type": STRING},
        "users": {"datasource": STRING},
    },
    references=COPY_REFERENCES,
)


# ---------------------------------------------------------------- the complete CRM database

PRICE_CATEGORIES = ("accessories", "glasses", "lenses", "sunglasses")

# Tables the target application does not use: emptied, schema kept.
EMPTIED_CATALOGUES = (
    "franchisestypes_packageordercategories",
    "cldiameters",
    "clradiuses",
    "orderspaymentssubtypes",
    "package_order_categories",
    "suppliers_integration_settings",
    "wholesale_clients",
)

# Tables owned through their own department column.
OWN_DEPARTMENT = {
    "access_journal": "department_id",
    "registry_records_settings": "department_id",
    "versions_browsers": "department_id",
    "cancellations": "department",
    "revisions": "department",
    "reevaluationgoods": "dept_id",
    "orderstosuppliers": "department_id",
    "goods": "location",
    "shop_orders": "department",
    "newsdepartments": "department_id",
    "departmentssettings": "department_id",
    "legalentitiesdepartments": "department_id",
    "legalentityrules": "department_id",
}

# Line and comment tables owned through the department of their document.
DOCUMENT_LINES = {
    "cancellationsgoods": ("cancellation_id", "cancellations", "department"),
    "revisionscomments": ("revision_id", "revisions", "department"),
    "revisionsusers": ("revision_id", "revisions", "department"),
    "revisionsgoods": ("revision_id", "revisions", "department"),
    "revisionsaccessories": ("revision_id", "revisions", "department"),
    "revisionsglasses": ("revision_id", "revisions", "department"),
    "revisionslenses": ("revision_id", "revisions", "department"),
    "revisionssunglasses": ("revision_id", "revisions", "department"),
    "orderstosupplierscomments": ("ordertosupplier_id", "orderstosuppliers", "department_id"),
    "orderstosuppliersgoods": ("ordertosupplier_id", "orderstosuppliers", "department_id"),
    "returnedgoods": ("return_id", "returns", "department"),
    "servicesreturns": ("return_id", "returns", "department"),
    "newsusers": ("user_id", "users", "department_id"),
}

# Tables owned through the department of their order.
ORDER_DEPENDANTS = (
    "medicalchartinstances",
    "returns",
    "orderspaymentssubsections",
    "orderspaymentssections",
    "orderspayments",
    "orderscomments",
    "ordersframes",
    "cancelledordersgoods",
    "expectedlenses",
    "expectedglasses",
    "applieddiscounts",
    "services",
    "prescriptions",
)

# Product subtype tables sharing their primary key with goods.
PRODUCT_SUBTYPES = ("accessories", "glasses", "lenses", "sunglasses")

# Tables whose user column is handed to the system user when it names foreign staff.
USER_HISTORY = {
    "orderscomments": ("user_id", None),
    "orderstosupplierscomments": ("user_id", None),
    "supplies": ("user_id", None),
    "services": ("employee", "employee IS NOT NULL"),
}


def _full_steps() -> dict[str, tuple]:
    steps: dict[str, list] = {}

    def add(table: str, *new) -> None:
        steps.setdefault(table, []).extend(new)

    for cat in PRICE_CATEGORIES:
        add(f"{cat}prices", PruneByEntitlement(f"franchisestypes_{cat}prices"))
        add(f"franchisestypes_{cat}prices", Empty())
    for t in EMPTIED_CATALOGUES:
        add(t, Empty())
    add("cities", DeleteWhere(f"city = '{REMOVED_CITY}'"))
    for t, (fk, parent, dept) in DOCUMENT_LINES.items():
        add(t, Prune(through(fk, parent, by_department(dept))))
    for t, dept in OWN_DEPARTMENT.items():
        add(t, Prune(by_department(dept)))
    add("reevaluation", PruneByChildren("reevaluationgoods", "reeval_id", by_department("dept_id")))
    for t in ORDER_DEPENDANTS:
        add(t, Prune(ORDER_PATH))
    add("servicestypes_groups", Prune(through("servicetype", "servicestypes", by_tenant("franchise_id"))))
    add("servicestypes", Prune(by_tenant("franchise_id")), Assign({"franchise_id": None}))
    add("discountsdepartments", Prune(through("discount_id", "discounts", by_tenant("franchise"))))
    add("discountsdetalizations", Prune(through("common_discount", "discounts", by_tenant("franchise"))))
    add("discounts", Prune(by_tenant("franchise")), Assign({"franchise": None}))
    for t in PRODUCT_SUBTYPES:
        add(t, Prune(through("id", "goods", by_department("location"))))
    add("supplies", Prune(by_department("department")))
    add("client_notes", Prune(through("client_id", "client_cards", by_tenant("franchise"))))
    add("client_cards", Prune(by_tenant("franchise"), only_if=f"id <> {ANONYMOUS_CLIENT}"), Assign({"franchise": None}))
    for t, (column, condition) in USER_HISTORY.items():
        add(t, Remap(through(column, "users", USER_PATH), SYSTEM_USER, condition))
    add(
        "users",
        Prune(USER_PATH, only_if=f"id NOT IN ({SYSTEM_USER}, {DEFAULT_ADMIN})"),
        Assign({"datasource": APP_NAME}),
        Rehome(SENTINEL_USERS, "department_id", "departments", "franchise", where=f"department_type = '{OFFICE}'"),
        Assign({"can_login_without_certificate": True}),
    )
    add("departments", Prune(by_tenant("franchise"), only_if=f"department_type <> '{WORKSHOP}'"), Assign({"franchise": None}))
    add("franchise", Empty())
    add("franchisetypes", Empty())
    add("innersettings", OverrideSettings(SETTINGS_OFF))
    return {t: tuple(v) for t, v in steps.items()}


FULL_STEPS = _full_steps()

FULL_REFERENCES = COPY_REFERENCES + tuple(
    Reference(t, fk, parent) for t, (fk, parent, _) in DOCUMENT_LINES.items()
) + tuple(Reference(t, "order_id", "shop_orders") for t in ORDER_DEPENDANTS if t not in ("services", "prescriptions")) + (
    Reference("returns", "department", "departments"),
    Reference("servicestypes_groups", "servicetype", "servicestypes"),
    Reference("discountsdepartments", "discount_id", "discounts"),
    Reference("discountsdepartments", "department_id", "departments"),
    Reference("discountsdetalizations", "common_discount", "discounts"),
) + tuple(Reference(t, "id", "goods") for t in PRODUCT_SUBTYPES)

# What a column refers to, wherever the complete database has a column of this name.
REFERENCE_COLUMNS = {
    "order_id": "shop_orders",
    "department": "departments",
    "department_id": "departments",
    "dept_id": "departments",
    "location": "departments",
    "user_id": "users",
    "employee": "users",
    "author_id": "users",
    "doctor_id": "users",
    "client_id": "client_cards",
    "prescription_id": "prescriptions",
    "reeval_id": "reevaluation",
    "revision_id": "revisions",
    "cancellation_id": "cancellations",
    "ordertosupplier_id": "orderstosuppliers",
    "return_id": "returns",
    "goods_id": "goods",
    "service_id": "services",
    "payment_id": "orderspayments",
    "section_id": "orderspaymentssections",
    "discount_id": "discounts",
    "common_discount": "discounts",
    "servicetype": "servicestypes",
    "servicetype_id": "servicestypes",
}


def references_by_name(columns: Mapping[str, Sequence[str]]) -> list[Reference]:
    """Every foreign key of the tables whose columns are given, judged by column name."""
    found = [Reference(t, c, REFERENCE_COLUMNS[c]) for t, names in columns.items() for c in names if c in REFERENCE_COLUMNS]
    return found + [Reference(t, "id", "goods") for t in PRODUCT_SUBTYPES if t in columns]


FULL = Manifest(
    tables=FULL_STEPS,
    unique_keys=SNAPSHOT_KEYS,
    columns={
        "franchise": {"type": STRING},
        "departments": {"department_type": STRING},
        "users": {"datasource": STRING},
        "cities": {"city": STRING},
    },
    references=FULL_REFERENCES,
)


__all__ = [
    "ANONYMOUS_CLIENT",
    "FULL",
    "FULL_STEPS",
    "APP_NAME",
    "COPY_REFERENCES",
    "DEFAULT_ADMIN",
    "DeleteWhere",
    "OFFICE",
    "OverrideSettings",
    "REMOVED_CITY",
    "SENTINEL_USERS",
    "SETTINGS_OFF",
    "SNAPSHOT",
    "SNAPSHOT_REFERENCES",
    "SNAPSHOT_TABLES",
    "SYSTEM_USER",
    "WORKSHOP",
    "by_department",
    "by_tenant",
    "through",
]
