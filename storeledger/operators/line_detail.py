"""The wide reporting table: every sale line with its sale, product, supplier, customer and department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALE_COLUMNS = ("sale_date", "store_id", "payment_method", "customer_id", "employee_id", "dept_id")


def lookup(table: DataFrame, key: str, **columns: str) -> DataFrame:
    """One row per non-null ``key``; each named column takes the smallest non-null value of its source column."""
    return table.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.min(source).alias(name) for name, source in columns.items()])


def sale_line_detail(
    items: DataFrame, merged: DataFrame, products: DataFrame, suppliers: DataFrame, customers: DataFrame, departments: DataFrame
) -> DataFrame:
    """One row per line of ``items``; what cannot be looked up is null.

    The small lookups are joined to each other first, so the lines meet only
    two tables: their sales and their products.
    """
    sales = (
        merged.select("sale_id", *SALE_COLUMNS)
        .join(lookup(departments, "dept_id", department="name"), "dept_id", "left")
        .join(lookup(customers, "customer_id", segment="segment"), "customer_id", "left")
    )
    catalogue = lookup(products, "product_id", product_name="name", category="category", supplier_id="supplier_id").join(
        lookup(suppliers, "supplier_id", supplier_name="name"), "supplier_id", "left"
    )
    money = T.DecimalType(10, 2)
    return (
        items.join(sales, "sale_id", "left")
        .join(catalogue, "product_id", "left")
        .select(
            "sale_id",
            "product_id",
            "quantity",
            F.col("unit_price").cast(money).alias("unit_price"),
            "discount_percent",
            F.col("item_total").cast(money).alias("item_total"),
            *SALE_COLUMNS,
            "department",
            "segment",
            "product_name",
            "category",
            "supplier_id",
            "supplier_name",
        )
    )
