"""Derived tables kept up to date by the event ingest, one micro-batch at a time.

* Daily metrics: each micro-batch adds parts that can be summed up, stored by
  sale month: a day's transactions and sales, and its customers as bitmaps, which
  keep distinct counts exact.  The months it touched are then put together from
  their parts, without reading a sale again, and rewritten with dynamic partition
  overwrite, so other months are untouched and a replay gives the same rows.
* Hourly store sales: each micro-batch writes additive partial sums per
  (store, clock hour) for sales that arrived at most two hours after their
  sale time, and counts the dropped ones per hour.  The table is the sum of
  the partials, so it does not depend on how the stream was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.common import table_exists
from storeledger.functions.money import ratio_half_up


def daily_summary(sales: DataFrame, count_type: str = "bigint", money: T.DecimalType = T.DecimalType(16, 2)) -> DataFrame:
    """Per sale date: transactions, total sales, average value (half-up to cents), distinct customers."""
    d = (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(F.col("sale_date").alias("day_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"), F.countDistinct("customer_id").alias("u"))
    )
    return d.select(
        "day_date",
        F.col("n").cast(count_type).alias("transaction_count"),
        F.col("s").cast(money).alias("total_sales"),
        ratio_half_up("s", "n", 2, 10).alias("avg_transaction_value"),
        F.col("u").cast(count_type).alias("unique_customers"),
    )


#: A customer id that is a number, as a bit of a bitmap; other ids are kept as they are.
NUMBERED_CUSTOMER = "^CUST([0-9]{10})$"


def daily_parts(sales: DataFrame) -> DataFrame:
    """What sales add to their days: ``day_date`` with counts and sums, with bits of customers, or with one customer's id."""
    dated = sales.where(F.col("sale_date").isNotNull()).withColumnRenamed("sale_date", "day_date")
    totals = dated.groupBy("day_date").agg(F.count("*").alias("n"), F.sum("total").alias("s"))
    numbered = F.regexp_extract("customer_id", NUMBERED_CUSTOMER, 1)
    customers = dated.where("customer_id IS NOT NULL").select("day_date", "customer_id", F.nullif(numbered, F.lit("")).cast("long").alias("number"))
    bits = (
        customers.where("number IS NOT NULL")
        .groupBy("day_date", F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    )
    others = customers.where("number IS NULL").select("day_date", "customer_id").distinct()
    return totals.unionByName(bits, allowMissingColumns=True).unionByName(others, allowMissingColumns=True)


def summary_of_parts(parts: DataFrame) -> DataFrame:
    """The same as ``daily_summary`` of all sales behind ``parts``."""
    merged = parts.groupBy("day_date", "bucket", "customer_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.bitmap_or_agg("bits").alias("bits"))
    d = merged.groupBy("day_date").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum(F.bitmap_count("bits") + F.col("customer_id").isNotNull().cast("int")).alias("u")
    )
    return d.select(
        "day_date",
        F.col("n").cast("bigint").alias("transaction_count"),
        F.col("s").cast(T.DecimalType(16, 2)).alias("total_sales"),
        ratio_half_up("s", "n", 2, 10).alias("avg_transaction_value"),
        F.col("u").cast("bigint").alias("unique_customers"),
    )


def refresh_daily_metrics(ingest, headers: DataFrame, mb) -> None:
    src = ingest.path("metrics_parts")
    rows = daily_parts(headers).select(
        "*",
        F.trunc("day_date", "month").alias("sale_month"),
        F.lit(mb.stream_id).alias("stream_id"),
        F.lit(mb.batch_id).alias("batch_id"),
    )
    # At most one value per calendar month.
    months = sorted(r[0] for r in headers.select(F.trunc("sale_date", "month")).distinct().collect() if r[0] is not None)
    if not months:
        return
    (
        rows.repartition("sale_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sale_month", "stream_id", "batch_id")
        .parquet(src)
    )
    # Put every day of the touched months together from its parts, and replace just those
    # months of the metrics table.
    current = ingest.spark.read.parquet(src).where(F.col("sale_month").isin(months))
    (
        summary_of_parts(current)
        .withColumn("day_month", F.trunc("day_date", "month"))
        .repartition("day_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day_month")
        .parquet(ingest.path("metrics_daily"))
    )


def write_hourly_partials(ingest, headers: DataFrame, mb) -> None:
    limit = ingest.opt.late_after_seconds
    over = F.timestamp_diff("MICROSECOND", F.col("sale_ts"), F.col("received_at")) > F.lit(limit * 1_000_000)
    h = headers.select("store_id", "total", F.date_trunc("hour", "sale_ts").alias("window_start"), over.alias("late"))
    (
        h.where(~F.col("late"))
        .groupBy("store_id", "window_start")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("total").alias("total_sales"))
        .write.mode("overwrite")
        .parquet(ingest.batch_path("hourly_partials", mb))
    )
    (
        h.where(F.col("late"))
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("dropped_events"))
        .write.mode("overwrite")
        .parquet(ingest.batch_path("late_drops", mb))
    )


def read_hourly_store_sales(ingest) -> DataFrame:
    p = ingest.path("hourly_partials")
    if not table_exists(ingest.spark, p):
        return ingest.spark.createDataFrame(
            [], "store_id string, window_start timestamp_ntz, transactions bigint, total_sales decimal(16,2)"
        )
    return (
        ingest.spark.read.parquet(p)
        .groupBy("store_id", "window_start")
        .agg(
            F.sum("transactions").cast("bigint").alias("transactions"),
            F.sum("total_sales").cast(T.DecimalType(16, 2)).alias("total_sales"),
        )
    )


def read_late_drops(ingest) -> DataFrame:
    return ingest.spark.read.parquet(ingest.path("late_drops")).groupBy("window_start").agg(
        F.sum("dropped_events").cast("bigint").alias("dropped_events")
    )
