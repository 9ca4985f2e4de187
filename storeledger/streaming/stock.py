"""Stock levels that follow the accepted sale events, with an alert when one falls to its reorder level.

Each micro-batch reads the levels that the one before it left, lowers them by
its own sales and writes the new levels and its alerts to its own folders.  A
replayed micro-batch starts from the same levels and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.common import table_exists

LEVELS = "product_id string, stock bigint, reorder_level int, watched boolean, stream_id string, batch_id bigint"
ALERTS = "product_id string, event_offset bigint, alerted_at timestamp_ntz, stock bigint, reorder_level int"

#: Offsets whose sales of one product are summed up in order within one group.
OFFSETS_PER_GROUP = 10_000


def first_shortages(levels: DataFrame, sold: DataFrame) -> DataFrame:
    """``product_id, event_offset, stock, reorder_level``: the first event that brings a watched product's
    stock to its reorder level.

    ``sold`` has one row of ``units`` per product and event.  The running sum is
    taken within stretches of offsets and over the sums of the stretches, so a
    product in every sale is not one group.
    """
    stretch = F.floor(F.col("event_offset") / OFFSETS_PER_GROUP)
    rows = sold.join(levels.where("watched").select("product_id"), "product_id", "left_semi").withColumn("stretch", stretch)
    earlier = Window.partitionBy("product_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("product_id", "stretch").agg(F.sum("units").alias("n")).select(
        "product_id", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    so_far = F.sum("units").over(Window.partitionBy("product_id", "stretch").orderBy("event_offset"))
    after = rows.withColumn("so_far", so_far).join(before, ["product_id", "stretch"]).join(levels, "product_id")
    short = after.withColumn("stock", F.col("stock") - F.col("before") - F.col("so_far")).where("stock <= reorder_level")
    first = short.groupBy("product_id").agg(F.min(F.struct("event_offset", "stock", "reorder_level")).alias("first"))
    return first.select("product_id", "first.*")


def levels_before(ingest, mb) -> DataFrame:
    """The levels that the stream's previous micro-batch left, or the stock before the stream."""
    path = ingest.path("stock_levels")
    if table_exists(ingest.spark, path):
        stored = ingest.spark.read.schema(LEVELS).parquet(path).where(
            (F.col("stream_id") == mb.stream_id) & (F.col("batch_id") < mb.batch_id)
        )
        last = stored.agg(F.max("batch_id")).first()[0]
        if last is not None:
            return stored.where(F.col("batch_id") == last).drop("stream_id", "batch_id")
    return ingest.opt.stock.select(
        "product_id", F.col("stock").cast("bigint").alias("stock"), "reorder_level", (F.col("stock") > F.col("reorder_level")).alias("watched")
    )


def follow_stock(ingest, lines: DataFrame, headers: DataFrame, mb) -> None:
    """Write the alerts that the micro-batch's ``lines`` raise, and the stock levels after it."""
    levels = levels_before(ingest, mb)
    sold = lines.where("product_id IS NOT NULL").groupBy("product_id", "event_offset").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")).alias("units")
    )
    received = headers.groupBy("event_offset").agg(F.min("received_at").alias("alerted_at"))
    alerts_path = ingest.batch_path("stock_alerts", mb)
    first_shortages(levels, sold).join(received, "event_offset").select(
        "product_id", "event_offset", "alerted_at", "stock", "reorder_level"
    ).write.mode("overwrite").parquet(alerts_path)

    alerted = ingest.spark.read.schema(ALERTS).parquet(alerts_path).select("product_id", F.lit(True).alias("alerted"))
    totals = sold.groupBy("product_id").agg(F.sum("units").alias("units"))
    levels.join(totals, "product_id", "left").join(alerted, "product_id", "left").select(
        "product_id",
        (F.col("stock") - F.coalesce("units", F.lit(0))).alias("stock"),
        "reorder_level",
        (F.col("watched") & F.col("alerted").isNull()).alias("watched"),
    ).write.mode("overwrite").parquet(ingest.batch_path("stock_levels", mb))


def read_stock_alerts(ingest) -> DataFrame:
    """All alerts raised so far."""
    path = ingest.path("stock_alerts")
    if not table_exists(ingest.spark, path):
        return ingest.spark.createDataFrame([], ALERTS)
    return ingest.spark.read.schema(ALERTS).parquet(path).drop("stream_id", "batch_id")
