"""Jobs on the cost of stock and on buying more of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.common import new_run_dir, read_table
from storeledger.operators import costing
from storeledger.operators.inventory import movement_type, reorder_alerts

RECENT_DAYS = 28


def inventory_fifo_cost(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cost all stock that left the warehouses, first in, first out, by product, month and kind of movement.

    What is still in stock is written with its cost to ``<out>/stock_layers``.
    """
    out = out or new_run_dir(spark, "fifo")
    stretches = costing.unit_stretches(read_table(spark, root, "inventory_transactions"))
    costing.matched_units(stretches).write.mode("overwrite").parquet(f"{out}/matched_units")
    matched = spark.read.parquet(f"{out}/matched_units")
    costing.stock_layers(matched).write.mode("overwrite").parquet(f"{out}/stock_layers")
    return costing.fifo_costs(matched)


def products_to_order(movements: DataFrame, products: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Products due for reorder: ``product_id, units, unit_cost, supplier_id``.

    Ordered are the units short of the reorder level and those picked in the last ``days`` days of the movements.
    """
    last = movements.agg(F.max("transaction_date")).first()[0]
    recent = (
        movements.where((movement_type() == "PICK") & (F.col("transaction_date") > F.date_sub(F.lit(last).cast("date"), days)))
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity").cast("long")).alias("used"))
    )
    known = products.groupBy("product_id").agg(F.min("supplier_id").alias("supplier_id"), F.min("cost").alias("unit_cost"))
    due = reorder_alerts(movements, products).join(recent, "product_id", "left").join(known, "product_id", "left")
    units = F.col("shortfall") + F.coalesce("used", F.lit(0))
    return due.select("product_id", units.alias("units"), F.col("unit_cost").cast("decimal(12,2)").alias("unit_cost"), "supplier_id").where("units > 0")


def supplier_purchase_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One purchase order per supplier for all products due for reorder.

    Products to order whose supplier is unknown are written to ``<out>/without_supplier``.
    """
    out = out or new_run_dir(spark, "purchase-orders")
    due = products_to_order(read_table(spark, root, "inventory_transactions"), read_table(spark, root, "products"))
    due.write.mode("overwrite").parquet(f"{out}/to_order")
    due, suppliers = spark.read.parquet(f"{out}/to_order"), read_table(spark, root, "suppliers").select("supplier_id", F.col("name").alias("supplier_name"))
    due.join(suppliers, "supplier_id", "left_anti").write.mode("overwrite").parquet(f"{out}/without_supplier")
    total = F.sum(F.col("units").cast("decimal(18,0)") * F.col("unit_cost"))
    orders = due.where("supplier_id IS NOT NULL").groupBy("supplier_id").agg(
        F.array_sort(F.collect_list(F.struct("product_id", "units", "unit_cost"))).alias("items"),
        F.sum("units").alias("order_units"),
        F.coalesce(total, F.lit(0)).cast(T.DecimalType(20, 2)).alias("order_total"),
    )
    return orders.join(suppliers, "supplier_id").select("supplier_id", "supplier_name", "items", "order_units", "order_total")
