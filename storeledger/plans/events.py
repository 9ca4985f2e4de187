"""Event-topic jobs, in batch over a topic snapshot and as Structured Streaming runs.

The stream jobs replay the topic snapshot ``<root>/sale_events.parquet`` in
offset order through the file source (one staged file per micro-batch) and
run the same ingest a live Kafka subscription would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.common import new_run_dir, read_table
from storeledger.operators import events as E
from storeledger.operators.sessions import sessionize
from storeledger.plans.sales import merged_sales
from storeledger.sources.topic import replay_micro_batches, stage_topic_files, topic_file_stream
from storeledger.streaming.drain import DEFAULT_IDLE_SECONDS, run_until_idle
from storeledger.streaming.ingest import InjectedFailure, IngestOptions, SaleEventIngest
from storeledger.streaming.metrics import read_hourly_store_sales
from storeledger.streaming.stock import read_stock_alerts

#: A larger topic snapshot is replayed in more micro-batches instead of larger ones.
LEAST_MICRO_BATCHES = 4


def decoded_events(spark: SparkSession, root: str) -> DataFrame:
    return E.decode_events(read_table(spark, root, "sale_events"))


def accepted_headers(decoded: DataFrame) -> DataFrame:
    """Batch form of the stream's acceptance rule: the first valid event per sale_id."""
    first = E.first_per_sale(E.event_headers(decoded)).where("first_of_sale").drop("first_of_sale")
    return first


# -- batch reads of the topic ---------------------------------------------
def event_sale_headers(spark: SparkSession, root: str) -> DataFrame:
    """One header per valid event, replays and reused ids included."""
    return E.event_headers(decoded_events(spark, root)).select("event_offset", *E.HEADER_COLUMNS)


def event_sale_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of every valid event."""
    return E.event_items(decoded_events(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """How late valid events arrive relative to their sale time, per sale date."""
    h = E.event_headers(decoded_events(spark, root))
    d = F.timestamp_diff("MICROSECOND", F.col("sale_ts"), F.col("received_at"))
    sec = 1_000_000
    h = h.select("sale_date", d.alias("d"))
    out = h.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when((F.col("d") >= 0) & (F.col("d") < 60 * sec), 1)).alias("on_time"),
        F.count(F.when((F.col("d") >= 60 * sec) & (F.col("d") < 3600 * sec), 1)).alias("late_1h"),
        F.count(F.when((F.col("d") >= 3600 * sec) & (F.col("d") < 86400 * sec), 1)).alias("late_1d"),
        F.count(F.when((F.col("d") >= 86400 * sec) | (F.col("d") < 0), 1)).alias("later"),
        F.max("d").alias("max_d"),
    )
    return out.select(
        "sale_date",
        *[F.col(c).cast("bigint").alias(c) for c in ("events", "on_time", "late_1h", "late_1d", "later")],
        F.call_function("div", F.col("max_d"), F.lit(sec)).cast("bigint").alias("max_delay_seconds"),
    )


def stream_batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Sales seen by the stream, by the batch load, or both, with total and customer differences."""
    stream = accepted_headers(decoded_events(spark, root)).select(
        "sale_id", F.col("total").alias("s_total"), F.col("customer_id").alias("s_cust"), F.lit(True).alias("in_s")
    )
    batch = merged_sales(spark, root).select(
        "sale_id", F.col("total").alias("b_total"), F.col("customer_id").alias("b_cust"), F.lit(True).alias("in_b")
    )
    j = stream.join(batch, "sale_id", "full_outer")
    both = F.col("in_s").isNotNull() & F.col("in_b").isNotNull()
    return j.select(
        "sale_id",
        F.when(both, "both").when(F.col("in_s").isNotNull(), "stream_only").otherwise("batch_only").alias("source"),
        F.when(both, (F.col("s_total") - F.col("b_total")).cast(T.DecimalType(14, 2))).alias("total_diff"),
        F.when(both, F.col("s_cust").eqNullSafe(F.col("b_cust"))).alias("same_customer"),
    )


def assemble_sale_events(spark: SparkSession, root: str) -> DataFrame:
    """Merged sales with their landed lines nested as events."""
    return E.assemble_sale_events(merged_sales(spark, root), read_table(spark, root, "sale_items_raw"))


def sale_event_publish(spark: SparkSession, root: str, topic_folder: str | None = None) -> DataFrame:
    """Encode merged sales as JSON events and publish the values, unkeyed, to a topic folder.

    Returns the (sale_id, value) messages.  ``publish_to_kafka`` sends the same
    values to a live topic.
    """
    msgs = E.encode_sale_events(merged_sales(spark, root), read_table(spark, root, "sale_items_raw"))
    folder = topic_folder or new_run_dir(spark, "published-events")
    msgs.select("value").write.mode("append").text(folder)
    return msgs


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``value`` of each message, unkeyed, to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


# -- streaming runs -----------------------------------------------------------
def run_topic_ingest(
    spark: SparkSession,
    root: str,
    options: IngestOptions | None = None,
    micro_batches: int | None = None,
    work: str | None = None,
) -> SaleEventIngest:
    """Replay the topic snapshot through the ingest, to the end, and return the ingest."""
    work = work or new_run_dir(spark, "ingest")
    events = read_table(spark, root, "sale_events")
    stage_topic_files(spark, events, f"{work}/topic", micro_batches or replay_micro_batches(events, LEAST_MICRO_BATCHES))
    ingest = SaleEventIngest(spark, f"{work}/out", options)
    ingest.run_to_end(topic_file_stream(spark, f"{work}/topic"), f"{work}/checkpoint")
    return ingest


def stream_sale_headers(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact rows the stream keeps: one per sale, from its first valid event."""
    return run_topic_ingest(spark, root).read("headers").select(*E.HEADER_COLUMNS)


def stream_sale_items(spark: SparkSession, root: str) -> DataFrame:
    """Line items written for the sales the stream accepts."""
    return run_topic_ingest(spark, root).read("items").select(*E.ITEM_COLUMNS)


def stream_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every event the stream does not apply, with its payload and reason."""
    return run_topic_ingest(spark, root).read("quarantine").select("event_offset", "received_at", "reason", "payload")


def stream_event_archive(spark: SparkSession, root: str) -> DataFrame:
    """The JSON archive of every parsed event, read back."""
    return run_topic_ingest(spark, root).read_archive()


def stream_archive_restore(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the header and item tables from the archived events, without the topic; returns each sale with its lines' number."""
    written = run_topic_ingest(spark, root)
    restored = SaleEventIngest(spark, new_run_dir(spark, "restored"))
    restored.restore_from(written)
    lines = restored.read("items").groupBy("sale_id").agg(F.count("*").alias("lines"))
    return restored.read("headers").join(lines, "sale_id", "left").select(
        *E.HEADER_COLUMNS, F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def stream_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock falls to their reorder level as the stream's sales come in, with the event that did it."""
    usable = read_table(spark, root, "products").where(
        "coalesce(is_active, true) AND stock IS NOT NULL AND reorder_level IS NOT NULL AND product_id IS NOT NULL"
    )
    stock = usable.groupBy("product_id").agg(F.min("stock").alias("stock"), F.max("reorder_level").alias("reorder_level"))
    ingest = run_topic_ingest(spark, root, IngestOptions(stock=stock, archive=False))
    return read_stock_alerts(ingest)


def stream_drain_on_idle(spark: SparkSession, root: str, idle_seconds: float = DEFAULT_IDLE_SECONDS) -> DataFrame:
    """Consume the topic with a processing-time trigger until it is quiet for ``idle_seconds``, then stop.

    Returns one row: why it stopped, micro-batches and input rows seen, and headers stored.
    """
    work = new_run_dir(spark, "drain")
    events = read_table(spark, root, "sale_events")
    stage_topic_files(spark, events, f"{work}/topic", replay_micro_batches(events, LEAST_MICRO_BATCHES))
    ingest = SaleEventIngest(spark, f"{work}/out", IngestOptions(archive=False))
    q = ingest.start(topic_file_stream(spark, f"{work}/topic"), f"{work}/checkpoint", available_now=False, processing_time="1 second")
    res = run_until_idle(q, idle_seconds=idle_seconds)
    headers = ingest.read("headers").count()
    return spark.createDataFrame(
        [(res.reason, res.batches, ingest.events_seen, float(idle_seconds), headers)],
        "stop_reason string, batches bigint, input_rows bigint, idle_seconds double, headers_stored bigint",
    )


def stream_restart_resume(spark: SparkSession, root: str, micro_batches: int | None = None) -> DataFrame:
    """Ingest half the topic, fail between the header and item writes, then resume to the end.

    The second run shares the first run's checkpoint; the returned header
    table equals one uninterrupted run.
    """
    work = new_run_dir(spark, "restart")
    events = read_table(spark, root, "sale_events")
    micro_batches = micro_batches or replay_micro_batches(events, LEAST_MICRO_BATCHES)
    half = max(1, micro_batches // 2)
    stage_topic_files(spark, events, f"{work}/topic", micro_batches, 0, half)
    fail_at = max(0, half - 1)
    ingest = SaleEventIngest(spark, f"{work}/out", IngestOptions(fail_after_headers_in_batch=fail_at))
    stream = topic_file_stream(spark, f"{work}/topic")
    try:
        ingest.run_to_end(stream, f"{work}/checkpoint")
    except Exception as exc:
        if "InjectedFailure" not in str(exc) and not isinstance(exc, InjectedFailure):
            raise
    stage_topic_files(spark, events, f"{work}/topic", micro_batches, half, micro_batches)
    resumed = SaleEventIngest(spark, f"{work}/out", IngestOptions())
    resumed.run_to_end(topic_file_stream(spark, f"{work}/topic"), f"{work}/checkpoint")
    return resumed.read("headers").select(*E.HEADER_COLUMNS)


def stream_unique_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per valid event, whether its sale_id is new against stored batch sales and earlier events."""
    known = read_table(spark, root, "sales_raw").select("sale_id")
    ingest = run_topic_ingest(spark, root, IngestOptions(known_sales=known))
    return ingest.read("unique_sales").select("event_offset", "sale_id", "accepted")


def stream_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only merge of stream headers into the batch-loaded sales fact table."""
    work = new_run_dir(spark, "upsert")
    fact = f"{work}/sales_fact"
    merged_sales(spark, root).write.mode("overwrite").parquet(f"{fact}/load_id=batch")
    run_topic_ingest(spark, root, IngestOptions(sales_fact_root=fact, archive=False), work=f"{work}/ingest")
    return spark.read.parquet(fact).select(*E.HEADER_COLUMNS)


def stream_metrics_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily metrics maintained by the stream, per micro-batch."""
    ingest = run_topic_ingest(spark, root, IngestOptions(daily_metrics=True, archive=False))
    return ingest.spark.read.parquet(ingest.path("metrics_daily")).select(
        "day_date", "transaction_count", "total_sales", "avg_transaction_value", "unique_customers"
    )


def stream_store_hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sales per store from the stream; sales arriving over two hours late are dropped."""
    ingest = run_topic_ingest(spark, root, IngestOptions(hourly_store_sales=True, archive=False))
    return read_hourly_store_sales(ingest)


def register_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Busy periods per store register: sessions of stream sales separated by gaps over 30 minutes."""
    ingest = run_topic_ingest(spark, root, IngestOptions(archive=False))
    h = ingest.read("headers").where(F.col("store_id").isNotNull() & F.col("register_id").isNotNull())
    h = h.withColumn("moment", F.concat_ws(" ", F.col("sale_date").cast("string"), "sale_time").try_cast("timestamp_ntz"))
    s = sessionize(h, ["store_id", "register_id"], "moment", "total", gap_minutes=30)
    return s.select(
        "store_id",
        "register_id",
        "session_start",
        "session_end",
        F.col("events").cast("bigint").alias("sales"),
        F.col("total").cast(T.DecimalType(16, 2)).alias("total"),
    )
