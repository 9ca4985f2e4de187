"""Daily, department and product sales metrics over merged sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql import types as T

from storeledger.common import bounded_broadcast
from storeledger.functions.money import ratio_half_up


def metrics_daily(merged: DataFrame) -> DataFrame:
    """Per sale date: transactions, total sales (tax included), average value, distinct customers."""
    daily = (
        merged.where(F.col("sale_date").isNotNull())
        .groupBy(F.col("sale_date").alias("day_date"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("total").alias("s"),
            F.countDistinct("customer_id").alias("u"),
        )
    )
    return daily.select(
        "day_date",
        F.col("n").cast("int").alias("transaction_count"),
        F.col("s").cast(T.DecimalType(14, 2)).alias("total_sales"),
        ratio_half_up("s", "n", 2, 10).alias("avg_transaction_value"),
        F.col("u").cast("int").alias("unique_customers"),
    )


def market_share(df: DataFrame, part: str, group_col: str, value: str, out: str = "market_share") -> DataFrame:
    """A row's fraction of the sum of ``value`` over its ``group_col``, half-up to four places."""
    w = Window.partitionBy(group_col)
    return df.withColumn(out, ratio_half_up(F.col(value), F.sum(value).over(w), 4, 5, 2, 2))


def metrics_department(merged: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department and sale date: A8's measures, the department name and its share of the day."""
    per = (
        merged.where(F.col("sale_date").isNotNull() & F.col("dept_id").isNotNull())
        .groupBy("dept_id", F.col("sale_date").alias("report_date"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("total").alias("s"),
            F.countDistinct("customer_id").alias("u"),
        )
    )
    per = market_share(per, "dept_id", "report_date", "s")
    names = bounded_broadcast(departments.select("dept_id", F.col("name")).dropDuplicates(["dept_id"]))
    return per.join(names, "dept_id", "left").select(
        F.col("dept_id").cast("int").alias("dept_id"),
        "name",
        F.col("n").cast("int").alias("transaction_count"),
        F.col("s").cast(T.DecimalType(14, 2)).alias("total_sales"),
        ratio_half_up("s", "n", 2, 10).alias("avg_transaction_value"),
        F.col("u").cast("int").alias("unique_customers"),
        F.col("market_share").cast(T.DecimalType(5, 4)).alias("market_share"),
        "report_date",
    )


def product_attributes(products: DataFrame) -> DataFrame:
    """One (name, category, dept_id) per product id: the smallest such triple (nulls first) when the id repeats."""
    return products.groupBy("product_id").agg(
        F.min(F.struct("name", "category", "dept_id")).alias("a")
    ).select("product_id", "a.name", "a.category", "a.dept_id")


def dated_lines(items: DataFrame, merged: DataFrame) -> DataFrame:
    """Sale lines dated by their merged sale; lines without a header or date are left out."""
    headers = merged.where(F.col("sale_date").isNotNull()).select("sale_id", "sale_date")
    return items.join(headers, "sale_id", "inner")


def metrics_product(items: DataFrame, merged: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and sale date: units, sales (tax excluded), mean unit price, transactions, revenue per unit.

    Lines are first summed per (sale, product), so the join to sale dates sees
    one row per pair and transactions are a plain count of pairs.
    """
    per_sale = items.where(F.col("product_id").isNotNull()).groupBy("sale_id", "product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum("item_total").alias("s"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_n"),
    )
    lines = dated_lines(per_sale, merged)
    per = lines.groupBy("product_id", F.col("sale_date").alias("report_date")).agg(
        F.sum("units").alias("units"),
        F.sum("s").alias("s"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.count(F.lit(1)).alias("tx"),
    )
    attrs = product_attributes(products)
    return per.join(attrs, "product_id", "left").select(
        "product_id",
        "name",
        "category",
        F.col("dept_id").cast("int").alias("dept_id"),
        F.col("units").cast("int").alias("units_sold"),
        F.col("s").cast(T.DecimalType(14, 2)).alias("total_sales"),
        ratio_half_up("price_sum", "price_n", 2, 10).alias("avg_price"),
        F.col("tx").cast("int").alias("transaction_count"),
        ratio_half_up("s", "units", 2, 10).alias("revenue_per_unit"),
        "report_date",
    )
