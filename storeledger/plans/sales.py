"""Batch sales jobs: the fragment merge, item counts and the three metrics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.common import read_table
from storeledger.operators import merge as M
from storeledger.operators import metrics as MX
from storeledger.operators.analytics import WALK_IN_CUSTOMER
from storeledger.operators.customers import credited_to_masters, customer_masters, master_summary
from storeledger.operators.line_detail import sale_line_detail
from storeledger.operators.recommendations import recommend_products
from storeledger.sources.warehouse import Warehouse, store


def merged_sales(spark: SparkSession, root: str) -> DataFrame:
    """Landed sales merged to one row per sale_id, with item counts from the landed lines."""
    return M.merge_sales(read_table(spark, root, "sales_raw"), read_table(spark, root, "sale_items_raw"))


def sales_duplicate_merge(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge sale fragments and store them as the sales fact table; returns the stored table."""
    return store(spark, merged_sales(spark, root), "sales_fact", warehouse)


def items_per_sale(spark: SparkSession, root: str) -> DataFrame:
    """Item rows and units per sale."""
    return M.items_per_sale(read_table(spark, root, "sale_items_raw"))


def duplicate_key_stats(spark: SparkSession, root: str) -> DataFrame:
    """How many landed sales rows share a sale_id."""
    return M.duplicate_key_stats(read_table(spark, root, "sales_raw"))


def metrics_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales metrics over merged sales."""
    return MX.metrics_daily(merged_sales(spark, root))


def metrics_department(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Department-day metrics with market share, stored as the department metrics table."""
    df = MX.metrics_department(merged_sales(spark, root), read_table(spark, root, "departments"))
    return store(spark, df, "metrics_department", warehouse)


def metrics_product(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Product-day metrics with product attributes, stored as the product metrics table."""
    df = MX.metrics_product(
        read_table(spark, root, "sale_items_raw"), merged_sales(spark, root), read_table(spark, root, "products")
    )
    return store(spark, df, "metrics_product", warehouse)


def department_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each department's daily sales and market share once duplicate sales are merged."""
    return MX.metrics_department(merged_sales(spark, root), read_table(spark, root, "departments"))


def customer_master_merge(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """People behind the customer records, with all their ids and purchases.

    Stores the master of every customer id as ``customer_masters`` and the sales
    fact with its customers replaced by their masters.
    """
    wh = warehouse or Warehouse(spark)
    masters = wh.write(customer_masters(read_table(spark, root, "customers")), "customer_masters", mode="overwrite")
    credited = wh.write(credited_to_masters(merged_sales(spark, root), masters), "sales_fact", mode="overwrite")
    return master_summary(masters, credited)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each customer to buy next, each with the purchase that suggests it."""
    buyers = merged_sales(spark, root).where(F.col("customer_id") != WALK_IN_CUSTOMER).select("sale_id", "customer_id")
    lines = read_table(spark, root, "sale_items_raw").where("product_id IS NOT NULL").select("sale_id", "product_id")
    purchases = lines.distinct().join(buyers, "sale_id").select("customer_id", "product_id").distinct()
    offered = read_table(spark, root, "products").where("coalesce(is_active, true)")
    return recommend_products(purchases, offered)


def sales_line_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every sale line with its sale, product, supplier, customer and department, for dashboards."""
    names = ("products", "suppliers", "customers", "departments")
    lookups = [read_table(spark, root, name) for name in names]
    return sale_line_detail(read_table(spark, root, "sale_items_raw"), merged_sales(spark, root), *lookups)
