"""Pricing sale lines from the catalogue and recomputing basket totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAX_RATE = "0.0825"


def list_prices(products: DataFrame) -> DataFrame:
    """One list price per product id: the smallest non-null price when the id repeats."""
    return products.groupBy("product_id").agg(F.min("price").alias("list_price"))


def price_line_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """unit_price = round(list_price × (1 − discount), 2), then item_total = round(unit_price × quantity, 2).

    Both roundings are half-up; a null discount keeps the list price and an
    unknown product gives null prices.
    """
    priced = items.join(list_prices(products), "product_id", "left")
    lp = F.col("list_price").cast(T.DecimalType(12, 2))
    unit = F.when(
        F.col("discount_percent").isNull(), lp
    ).otherwise(F.round(lp * (F.lit(1) - F.col("discount_percent")), 2)).cast(T.DecimalType(12, 2))
    return priced.select(
        "sale_id",
        "product_id",
        "quantity",
        "discount_percent",
        lp.alias("list_price"),
        unit.alias("unit_price"),
    ).withColumn("item_total", F.round(F.col("unit_price") * F.col("quantity"), 2).cast(T.DecimalType(14, 2)))


def basket_totals(items: DataFrame, rate: str = TAX_RATE) -> DataFrame:
    """Per sale: subtotal = Σ item_total (0.00 if all null), tax = round(subtotal × rate, 2) once, total, line count."""
    money = T.DecimalType(14, 2)
    per = items.groupBy("sale_id").agg(
        F.coalesce(F.sum("item_total"), F.lit(0)).cast(money).alias("line_subtotal"),
        F.count(F.lit(1)).alias("line_count"),
    )
    tax = F.round(F.col("line_subtotal") * F.lit(rate).cast(T.DecimalType(6, 4)), 2).cast(money)
    return per.withColumn("line_tax", tax).withColumn("line_total", (F.col("line_subtotal") + F.col("line_tax")).cast(money))
