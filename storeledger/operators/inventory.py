"""Stock from the history of inventory movements.

A movement becomes one or two signed legs (warehouse, quantity): receipts
and returns add to the destination, picks and write-offs remove from the
source, transfers do both, and adjustments add their (possibly negative)
quantity to the destination or, without one, to the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def movement_type(c: str = "transaction_type") -> Column:
    return F.upper(F.btrim(F.col(c)))


def movement_legs(tx: DataFrame) -> DataFrame:
    """Signed legs (product_id, warehouse_id, qty, transaction_date) of counted movements."""
    t = movement_type()
    q = F.col("quantity").cast("long")
    frm, to = F.col("from_warehouse"), F.col("to_warehouse")

    def leg(wh: Column, sign: int) -> Column:
        return F.struct(wh.alias("warehouse_id"), (q * sign).alias("qty"))

    legs = (
        F.when(t.isin("RECEIVE", "RETURN"), F.array(leg(to, 1)))
        .when(t.isin("PICK", "WRITE_OFF"), F.array(leg(frm, -1)))
        .when(t == "TRANSFER", F.array(leg(frm, -1), leg(to, 1)))
        .when(t == "ADJUST", F.array(leg(F.coalesce(to, frm), 1)))
    )
    return (
        tx.where(F.col("product_id").isNotNull())
        .select("product_id", "transaction_date", F.explode(legs).alias("l"))
        .select("product_id", F.col("l.warehouse_id").alias("warehouse_id"), F.col("l.qty").alias("qty"), "transaction_date")
        .where(F.col("warehouse_id").isNotNull())
    )


def stock_on_hand(tx: DataFrame) -> DataFrame:
    return movement_legs(tx).groupBy("product_id", "warehouse_id").agg(
        F.sum("qty").cast("bigint").alias("on_hand"), F.max("transaction_date").alias("last_movement_date")
    )


def reorder_alerts(tx: DataFrame, products: DataFrame) -> DataFrame:
    stock = movement_legs(tx).groupBy("product_id").agg(F.sum("qty").alias("stock"))
    levels = (
        products.where(F.coalesce(F.col("is_active"), F.lit(True)) & F.col("reorder_level").isNotNull())
        .groupBy("product_id")
        .agg(F.max("reorder_level").alias("reorder_level"))
    )
    j = levels.join(stock, "product_id", "left").withColumn("stock", F.coalesce("stock", F.lit(0)).cast("bigint"))
    return j.where(F.col("stock") <= F.col("reorder_level")).select(
        "product_id",
        "stock",
        F.col("reorder_level").cast("int"),
        (F.col("reorder_level") - F.col("stock")).cast("bigint").alias("shortfall"),
    )


def inventory_daily_balance(tx: DataFrame) -> DataFrame:
    """Net change per warehouse and day and the running balance (a window over days per warehouse)."""
    d = movement_legs(tx).groupBy("warehouse_id", "transaction_date").agg(F.sum("qty").alias("net_change"))
    w = Window.partitionBy("warehouse_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return d.select(
        "warehouse_id",
        "transaction_date",
        F.col("net_change").cast("bigint"),
        F.sum("net_change").over(w).cast("bigint").alias("balance"),
    )


def latest_unit_cost(tx: DataFrame) -> DataFrame:
    """Unit cost of each product's latest costed movement by (date, time text, id); ties take the largest cost."""
    order = F.struct("transaction_date", "transaction_time", "transaction_id", "unit_cost")
    return tx.where(F.col("unit_cost").isNotNull() & F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max_by("unit_cost", order).alias("cost")
    )


def inventory_valuation_by_warehouse(tx: DataFrame) -> DataFrame:
    pos = stock_on_hand(tx)
    j = pos.join(latest_unit_cost(tx), "product_id", "left")
    positive = F.col("on_hand") > 0
    return j.groupBy("warehouse_id").agg(
        F.count(F.when(positive, 1)).cast("bigint").alias("products"),
        F.coalesce(F.sum(F.when(positive, F.col("on_hand"))), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(positive, F.col("on_hand") * F.col("cost"))), F.lit(0)).cast(T.DecimalType(20, 2)).alias("value"),
    )


def warehouse_transfer_flows(tx: DataFrame) -> DataFrame:
    t = tx.where(
        (movement_type() == "TRANSFER") & F.col("from_warehouse").isNotNull() & F.col("to_warehouse").isNotNull()
    )
    return t.groupBy("from_warehouse", "to_warehouse", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transfers"),
        F.sum(F.col("quantity").cast("long")).cast("bigint").alias("units"),
        F.sum("total_value").cast(T.DecimalType(20, 2)).alias("value"),
    )


def pick_sale_reconciliation(tx: DataFrame, items: DataFrame) -> DataFrame:
    picks = (
        tx.where((movement_type() == "PICK") & F.col("reference_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(F.col("reference_id").alias("sale_id"), "product_id")
        .agg(F.sum(F.col("quantity").cast("long")).alias("picked"))
    )
    sold = (
        items.where(F.col("product_id").isNotNull())
        .groupBy("sale_id", "product_id")
        .agg(F.sum(F.col("quantity").cast("long")).alias("sold"))
    )
    j = picks.join(sold, ["sale_id", "product_id"], "full_outer")
    p = F.coalesce("picked", F.lit(0)).cast("bigint")
    s = F.coalesce("sold", F.lit(0)).cast("bigint")
    return j.select(
        "sale_id",
        "product_id",
        p.alias("picked_units"),
        s.alias("sold_units"),
        F.when(p == s, "match").when(p < s, "short_pick").otherwise("over_pick").alias("status"),
    )


def inventory_stockout_days(tx: DataFrame, as_of: str | None = None) -> DataFrame:
    """Days each product was out of stock in each warehouse, up to ``as_of``.

    The end-of-day balance after a movement day holds until the next movement
    day, so each movement day contributes the days to the next one (or to
    ``as_of``, default the last movement date of the whole history) when its
    balance is at or below zero.  One row per (product, warehouse) with a
    stockout: stockout_days, first_stockout_date and the current balance.
    """
    legs = movement_legs(tx)
    daily = legs.groupBy("product_id", "warehouse_id", "transaction_date").agg(F.sum("qty").alias("net"))
    end = F.lit(as_of).cast("date") if as_of else F.lit(tx.agg(F.max("transaction_date")).first()[0])
    w = Window.partitionBy("product_id", "warehouse_id").orderBy("transaction_date")
    d = daily.select(
        "product_id",
        "warehouse_id",
        "transaction_date",
        F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("balance"),
        F.lead("transaction_date").over(w).alias("next_date"),
    )
    until = F.least(F.coalesce(F.col("next_date"), F.date_add(end, 1)), F.date_add(end, 1))
    days = F.when((F.col("balance") <= 0) & (F.col("transaction_date") <= end), F.datediff(until, F.col("transaction_date")))
    out = d.groupBy("product_id", "warehouse_id").agg(
        F.coalesce(F.sum(days), F.lit(0)).cast("bigint").alias("stockout_days"),
        F.min(F.when(F.col("balance") <= 0, F.col("transaction_date"))).alias("first_stockout_date"),
        F.max_by("balance", "transaction_date").cast("bigint").alias("balance"),
    )
    return out.where(F.col("stockout_days") > 0)
