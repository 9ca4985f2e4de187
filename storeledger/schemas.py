"""Declared warehouse schemas, keys and the sale-event layout.

Types follow the warehouse DDL: ``varchar(n)`` columns are strings with a
length rule, ``time`` columns are fixed-width ``HH:mm:ss.SSSSSS`` strings and
money is ``decimal(p, s)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None
    default: object | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
B = T.BooleanType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def vc(name: str, n: int, required: bool = False) -> Col:
    return Col(name, S, required, n)


DEPARTMENTS = Table(
    "departments",
    (
        Col("dept_id", I, True),
        vc("name", 100, True),
        Col("annual_revenue", dec(12, 2)),
        Col("floor", I),
        Col("annual_budget", dec(12, 2)),
        Col("marketing_budget", dec(12, 2)),
        Col("area_sqft", I),
        Col("num_sections", I),
        Col("profit_margin", dec(4, 2)),
        Col("customer_satisfaction", dec(3, 1)),
        Col("inventory_turnover", dec(4, 1)),
    ),
    ("dept_id",),
)

PRODUCTS = Table(
    "products",
    (
        vc("product_id", 20, True),
        vc("name", 200, True),
        Col("description", S),
        Col("dept_id", I),
        vc("category", 100),
        vc("brand", 100),
        Col("price", dec(10, 2), True),
        Col("cost", dec(10, 2)),
        Col("stock", I),
        Col("reorder_level", I),
        vc("supplier_id", 20),
        Col("weight_kg", dec(10, 2)),
        vc("dimensions", 100),
        Col("is_active", B, default=True),
        Col("date_added", D),
        vc("warehouse_id", 20),
    ),
    ("product_id",),
)

CUSTOMERS = Table(
    "customers",
    (
        vc("customer_id", 20, True),
        vc("first_name", 100),
        vc("last_name", 100),
        vc("email", 200),
        vc("phone", 50),
        vc("address", 200),
        vc("city", 100),
        vc("state", 2),
        vc("zip_code", 10),
        Col("join_date", D),
        Col("birth_date", D),
        vc("gender", 10),
        Col("loyalty_points", I),
        vc("segment", 50),
        vc("preferred_payment", 50),
        Col("marketing_opt_in", B),
        Col("last_purchase_date", D),
        vc("card_type", 20),
        vc("card_last_four", 4),
        vc("card_expiry", 10),
    ),
    ("customer_id",),
)

EMPLOYEES = Table(
    "employees",
    (
        vc("employee_id", 20, True),
        vc("first_name", 100),
        vc("last_name", 100),
        vc("email", 200),
        vc("phone", 50),
        Col("dept_id", I),
        vc("job_title", 100),
        Col("salary", dec(10, 2)),
        Col("hire_date", D),
        Col("birth_date", D),
        vc("address", 200),
        vc("city", 100),
        vc("state", 2),
        vc("zip_code", 10),
        Col("is_manager", B, default=False),
        vc("reports_to", 20),
        vc("emergency_contact", 100),
        vc("emergency_phone", 50),
        Col("termination_date", D),
        vc("termination_reason", 200),
    ),
    ("employee_id",),
)

SUPPLIERS = Table(
    "suppliers",
    (
        vc("supplier_id", 20, True),
        vc("name", 100, True),
        vc("contact_name", 100),
        vc("contact_title", 100),
        vc("email", 200),
        vc("phone", 50),
        vc("address", 200),
        vc("city", 100),
        vc("state", 2),
        vc("zip_code", 10),
        vc("country", 50),
        vc("website", 100),
        vc("industry", 100),
        Col("primary_dept_id", I),
        vc("payment_terms", 50),
        Col("rating", I),
        Col("active_since", D),
    ),
    ("supplier_id",),
)

WAREHOUSES = Table(
    "warehouses",
    (
        vc("warehouse_id", 20, True),
        vc("name", 100),
        vc("address", 200),
        vc("city", 100),
        vc("state", 2),
        vc("zip_code", 10),
        Col("capacity_sqft", I),
        vc("manager_id", 20),
        vc("phone", 50),
    ),
    ("warehouse_id",),
)

SALES_FACT = Table(
    "sales_fact",
    (
        vc("sale_id", 20, True),
        vc("customer_id", 20),
        vc("employee_id", 20),
        Col("sale_date", D, True),
        Col("sale_time", S, True),
        Col("dept_id", I),
        Col("subtotal", dec(10, 2), True),
        Col("tax", dec(10, 2), True),
        Col("total", dec(10, 2), True),
        vc("payment_method", 50),
        vc("store_id", 20),
        vc("register_id", 20),
        Col("items_count", I),
    ),
    ("sale_id",),
)

SALES_ITEMS = Table(
    "sales_items",
    (
        Col("sale_item_id", L, True),
        vc("sale_id", 20, True),
        vc("product_id", 20, True),
        Col("quantity", I, True),
        Col("unit_price", dec(10, 2), True),
        Col("discount_percent", dec(5, 2)),
        Col("item_total", dec(10, 2), True),
    ),
    ("sale_id", "product_id"),
)

INVENTORY_TRANSACTIONS = Table(
    "inventory_transactions",
    (
        vc("transaction_id", 20, True),
        vc("product_id", 20),
        Col("transaction_date", D, True),
        Col("transaction_time", S, True),
        vc("transaction_type", 50, True),
        Col("quantity", I, True),
        vc("from_warehouse", 20),
        vc("to_warehouse", 20),
        Col("unit_cost", dec(10, 2)),
        Col("total_value", dec(10, 2)),
        vc("reference_id", 20),
        vc("employee_id", 20),
    ),
    ("transaction_id",),
)

METRICS_DEPARTMENT = Table(
    "metrics_department",
    (
        Col("dept_id", I, True),
        vc("name", 100),
        Col("transaction_count", I),
        Col("total_sales", dec(14, 2)),
        Col("avg_transaction_value", dec(10, 2)),
        Col("unique_customers", I),
        Col("market_share", dec(5, 4)),
        Col("report_date", D, True),
    ),
    ("dept_id", "report_date"),
)

METRICS_DAILY = Table(
    "metrics_daily",
    (
        Col("day_date", D, True),
        Col("transaction_count", I),
        Col("total_sales", dec(14, 2)),
        Col("avg_transaction_value", dec(10, 2)),
        Col("unique_customers", I),
    ),
    ("day_date",),
)

METRICS_PRODUCT = Table(
    "metrics_product",
    (
        vc("product_id", 20, True),
        vc("name", 200),
        vc("category", 100),
        Col("dept_id", I),
        Col("units_sold", I),
        Col("total_sales", dec(14, 2)),
        Col("avg_price", dec(10, 2)),
        Col("transaction_count", I),
        Col("revenue_per_unit", dec(10, 2)),
        Col("report_date", D, True),
    ),
    ("product_id", "report_date"),
)

WAREHOUSE_TABLES = (
    DEPARTMENTS,
    PRODUCTS,
    CUSTOMERS,
    EMPLOYEES,
    SUPPLIERS,
    WAREHOUSES,
    SALES_FACT,
    SALES_ITEMS,
    INVENTORY_TRANSACTIONS,
    METRICS_DAILY,
    METRICS_DEPARTMENT,
    METRICS_PRODUCT,
)

TABLES = {t.name: t for t in WAREHOUSE_TABLES}

# Landing dataset name -> warehouse table it loads.
LANDING_TARGETS = {
    "departments": "departments",
    "warehouses": "warehouses",
    "suppliers": "suppliers",
    "products": "products",
    "customers": "customers",
    "employees": "employees",
    "sales_raw": "sales_fact",
    "sale_items_raw": "sales_items",
    "inventory_transactions": "inventory_transactions",
}

# Landing sale lines carry no surrogate id.
SALE_ITEM_LINE_COLUMNS = ("sale_id", "product_id", "quantity", "unit_price", "discount_percent", "item_total")

# Layout of an event-topic record, as a Kafka source exposes it offline.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("event_offset", L),
        T.StructField("topic_partition", I),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value", T.BinaryType()),
    ]
)

EVENT_ITEM_FIELDS = ("product_id", "quantity", "unit_price", "discount_percent", "item_total")
