"""A hand-built CRM database covering the edge cases of the split.

Every value here is made up for the tests.  Tables the full manifest needs but
the fixture does not fill are created empty, with the columns the manifest
names.  Each table also gets a payload column of a non-key type to show that
unknown columns pass through unchanged.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tenantcut.plans.manifest import INTEGER, STRING
from tenantcut.presets.retail_crm import ANONYMOUS_CLIENT as ANON
from tenantcut.presets.retail_crm import DEFAULT_ADMIN as ADMIN
from tenantcut.presets.retail_crm import FULL
from tenantcut.presets.retail_crm import SYSTEM_USER as SYS

TS = dt.datetime(2020, 5, 17, 8, 30, 0)

# table -> (columns, rows); the payload column is added afterwards.
ROWS = {
    "franchise": (["id", "name", "type"], [(1, "north", "A"), (2, "south", "B"), (3, "hub", "D"), (4, None, "A")]),
    "departments": (
        ["id", "franchise", "department_type"],
        [(10, 1, "Офис"), (11, 1, "shop"), (12, 1, "Офис"), (20, 2, "Офис"), (21, 2, None), (30, 3, "Офис"),
         (31, 3, "Цех"), (40, None, "shop"), (41, 4, "shop")],
    ),
    "users": (
        ["id", "department_id", "datasource", "can_login_without_certificate"],
        [(SYS, 30, "light", False), (ADMIN, 30, "light", True), (1, 11, None, None), (2, 20, "light", False),
         (3, 31, "light", False), (4, None, "light", True)],
    ),
    "newsusers": (["user_id"], [(1,), (2,), (SYS,)]),
    "shop_orders": (
        ["id", "department", "prescription_id"],
        [(100, 11, 1), (101, 20, 2), (102, None, None), (103, 999, None), (104, 41, None)],
    ),
    "prescriptions": (["id", "order_id"], [(1, 100), (2, 101), (3, None)]),
    "orderscomments": (
        ["order_id", "user_id"],
        [(100, 1), (100, 1), (100, 3), (100, ADMIN), (100, None), (101, 1), (None, 2)],
    ),
    "returns": (["id", "order_id", "department"], [(1, 100, 11), (2, 101, 11), (3, 100, 20)]),
    "returnedgoods": (["return_id"], [(1,), (2,), (3,)]),
    "goods": (["id", "location"], [(1, 11), (2, 31), (3, None)]),
    "lenses": (["id"], [(1,), (2,), (3,)]),
    "reevaluation": (["id"], [(1,), (2,), (3,), (4,)]),
    "reevaluationgoods": (["reeval_id", "dept_id"], [(1, 11), (2, 20), (3, 11), (3, 20)]),
    "discounts": (["id", "franchise"], [(1, 1), (2, 2), (3, None)]),
    "discountsdepartments": (["discount_id", "department_id"], [(3, 20)]),
    "client_cards": (["id", "franchise"], [(1, 1), (2, 2), (3, None), (ANON, 3)]),
    "client_notes": (["id", "client_id"], [(1, 1), (2, 2), (3, 3), (4, ANON)]),
    "lensesprices": (["id"], [(1,), (2,), (3,), (4,), (5,)]),
    "franchisestypes_lensesprices": (
        ["rule_id", "franchise_type"],
        [(1, "A"), (2, "B"), (3, "A"), (3, "B"), (3, "B"), (5, None)],
    ),
    "cities": (["city"], [("Москва",), ("Lagos",), (None,)]),
    "innersettings": (["name", "value"], [("hasFranchise", "true"), ("currency", "USD")]),
}

BOOLEAN_COLUMNS = {"can_login_without_certificate"}


def _type(column: str, kind: str):
    if column in BOOLEAN_COLUMNS:
        return BooleanType()
    if kind == INTEGER:
        return LongType()
    return StringType()


def _payload(i: int):
    return (decimal.Decimal(f"{i}.25"), TS + dt.timedelta(days=i), [f"p{i}", None])


PAYLOAD = [
    StructField("amount", DecimalType(12, 2)),
    StructField("stamp", TimestampType()),
    StructField("labels", ArrayType(StringType())),
]


def build(spark: SparkSession, overrides: dict | None = None) -> dict:
    """All tables of the full manifest as DataFrames; ``overrides`` replaces rows of some tables."""
    rows = dict(ROWS)
    rows.update(overrides or {})
    required = FULL.required_columns()
    tables = {}
    for name in FULL.input_tables():
        cols, data = rows.get(name, ([], []))
        kinds = dict(required.get(name, {}))
        for c in cols:
            kinds.setdefault(c, INTEGER)
        ordered = list(cols) + [c for c in kinds if c not in cols]
        fields = [StructField(c, _type(c, kinds.get(c, STRING))) for c in ordered]
        schema = StructType(fields + PAYLOAD)
        full_rows = [tuple(r) + (None,) * (len(ordered) - len(r)) + _payload(i) for i, r in enumerate(data)]
        tables[name] = spark.createDataFrame(full_rows, schema)
    return tables
