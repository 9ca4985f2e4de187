"""The nightly run: batch and stream sales in one warehouse, and its dashboard tables filled from both."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.common import read_table, run_concurrently
from storeledger.operators import metrics as MX
from storeledger.operators.surrogate import assign_surrogate_ids, largest_id
from storeledger.plans.events import run_topic_ingest
from storeledger.plans.sales import merged_sales
from storeledger.plans.warehouse import ITEM_ID_ORDER
from storeledger.schemas import SALE_ITEM_LINE_COLUMNS
from storeledger.sources.warehouse import Warehouse
from storeledger.streaming.ingest import IngestOptions, SaleEventIngest

DASHBOARD_TABLES = {"metrics_daily": "day_date", "metrics_department": "report_date", "metrics_product": "report_date"}


def store_lines(wh: Warehouse, lines: DataFrame, mode: str) -> None:
    """Write sale lines with surrogate ids, which go on after those already stored when ``mode`` is append."""
    start = largest_id(wh.read("sales_items")) if mode == "append" else 0
    wh.write(assign_surrogate_ids(lines, ITEM_ID_ORDER, start), "sales_items", mode=mode)


def warehouse_nightly_run(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None, ingest: SaleEventIngest | None = None
) -> DataFrame:
    """Store batch sales, add those that only the stream has, and refill the three dashboard tables.

    ``ingest`` has the stream's tables; without it the topic snapshot is replayed.
    Returns the rows and sales that each dashboard table holds for each day.
    """
    wh = warehouse or Warehouse(spark)
    wh.create_tables()
    landed_lines = read_table(spark, root, "sale_items_raw").select(*SALE_ITEM_LINE_COLUMNS)
    # The stream's micro-batches leave cores idle, which the batch tables can use.
    stored = run_concurrently(
        {
            "stream": lambda: ingest or run_topic_ingest(spark, root, IngestOptions(archive=False)),
            "sales": lambda: wh.write(merged_sales(spark, root), "sales_fact", mode="overwrite"),
            "lines": lambda: store_lines(wh, landed_lines, "overwrite"),
        }
    )
    ingest, batch = stored["stream"], stored["sales"]
    # A sale that also landed in batch counts as the batch has it.
    only_streamed = ingest.read("headers").join(batch.select("sale_id"), "sale_id", "left_anti").select(*batch.columns)
    only_streamed.write.mode("overwrite").parquet(wh.path("stream_only_sales"))
    added = spark.read.parquet(wh.path("stream_only_sales"))
    added_lines = ingest.read("items").join(added.select("sale_id"), "sale_id", "left_semi").select(*SALE_ITEM_LINE_COLUMNS)

    sales = wh.write(added, "sales_fact", mode="append")
    store_lines(wh, added_lines, "append")
    lines = landed_lines.unionByName(added_lines)
    filled = {
        "metrics_daily": MX.metrics_daily(sales),
        "metrics_department": MX.metrics_department(sales, read_table(spark, root, "departments")),
        "metrics_product": MX.metrics_product(lines, sales, read_table(spark, root, "products")),
    }
    run_concurrently({name: (lambda n=name, df=df: wh.write(df, n, mode="overwrite")) for name, df in filled.items()})
    days = [
        wh.read(name)
        .groupBy(F.lit(name).alias("table_name"), F.col(day).alias("report_date"))
        .agg(F.count("*").alias("rows_stored"), F.coalesce(F.sum("total_sales"), F.lit(0)).cast(T.DecimalType(20, 2)).alias("total_sales"))
        for name, day in DASHBOARD_TABLES.items()
    ]
    return reduce(DataFrame.union, days)

