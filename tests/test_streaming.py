"""Stream ingest: equal to the batch rule, replay-safe, restart-safe."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from storeledger.common import new_run_dir, read_table
from storeledger.operators import events as E
from storeledger.plans import events as P
from storeledger.schemas import TOPIC_SCHEMA
from storeledger.sources.topic import stage_topic_files, topic_file_stream
from storeledger.streaming.ingest import IngestOptions, SaleEventIngest


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stream_equals_batch_rule_and_restart_equals_one_run(spark, request, folder):
    root = request.getfixturevalue(folder)
    one = P.run_topic_ingest(spark, root, micro_batches=3)
    headers = one.read("headers").select(*E.HEADER_COLUMNS)
    batch = P.accepted_headers(P.decoded_events(spark, root)).select(*E.HEADER_COLUMNS)
    assert same_rows(headers, batch)
    assert headers.groupBy("sale_id").count().where("count > 1").count() == 0

    # Every event is either applied once or quarantined once.
    events = read_table(spark, root, "sale_events").count()
    applied = one.spark.read.parquet(one.path("headers")).count()
    quarantined = one.read("quarantine").count()
    assert applied + quarantined == events

    # Items of accepted sales only, and every item has its header.
    items = one.read("items")
    assert items.join(headers, "sale_id", "left_anti").count() == 0

    restarted = P.stream_restart_resume(spark, root, micro_batches=4)
    assert same_rows(restarted, headers)


def test_replayed_micro_batch_changes_nothing(spark, sf001):
    work = new_run_dir(spark, "replay-test")
    events = read_table(spark, sf001, "sale_events")
    ingest = SaleEventIngest(spark, f"{work}/out", IngestOptions())
    part = events.where(F.col("event_offset") < 100)
    ingest.process_batch(part, 0)
    ingest.process_batch(events.where(F.col("event_offset") >= 100), 1)
    before = {t: ingest.read(t).collect() for t in ("headers", "items", "quarantine")}
    ingest.process_batch(part, 0)
    after = {t: ingest.read(t).collect() for t in ("headers", "items", "quarantine")}
    for t in before:
        assert sorted(map(tuple, before[t]), key=repr) == sorted(map(tuple, after[t]), key=repr)


def test_archive_holds_every_parsed_event_once(spark, odd_dir):
    ingest = P.run_topic_ingest(spark, odd_dir, micro_batches=3)
    archived = ingest.read_archive()
    decoded = P.decoded_events(spark, odd_dir)
    assert archived.count() == decoded.where(F.col("v").isNotNull()).count()
    assert archived.groupBy("event_offset").count().where("count > 1").count() == 0


def test_unique_sales_and_upsert(spark, sf001):
    unique = P.stream_unique_sales(spark, sf001)
    stored = read_table(spark, sf001, "sales_raw").select("sale_id").distinct()
    accepted = unique.where("accepted")
    assert accepted.join(stored, "sale_id", "left_semi").count() == 0
    assert accepted.groupBy("sale_id").count().where("count > 1").count() == 0
    upserted = P.stream_sales_upsert(spark, sf001)
    assert upserted.groupBy("sale_id").count().where("count > 1").count() == 0
    from storeledger.plans.sales import merged_sales

    merged = merged_sales(spark, sf001)
    assert merged.exceptAll(upserted).count() == 0


def test_hourly_store_sales_drop_late_sales_whatever_the_batching(spark, sf001):
    a = P.run_topic_ingest(spark, sf001, IngestOptions(hourly_store_sales=True, archive=False), micro_batches=2)
    b = P.run_topic_ingest(spark, sf001, IngestOptions(hourly_store_sales=True, archive=False), micro_batches=5)
    from storeledger.streaming.metrics import read_hourly_store_sales

    assert same_rows(read_hourly_store_sales(a), read_hourly_store_sales(b))
    headers = P.accepted_headers(P.decoded_events(spark, sf001))
    late = F.timestamp_diff("MICROSECOND", F.col("sale_ts"), F.col("received_at")) > 2 * 3600 * 1_000_000
    kept = headers.where(~late).groupBy("store_id", F.date_trunc("hour", "sale_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total").cast("decimal(16,2)").alias("total_sales")
    )
    assert same_rows(read_hourly_store_sales(a), kept)


def test_stream_daily_metrics_equal_batch_summary(spark, sf001):
    from storeledger.streaming.metrics import daily_summary

    streamed = P.stream_metrics_daily(spark, sf001)
    batch = daily_summary(P.accepted_headers(P.decoded_events(spark, sf001)))
    assert same_rows(streamed, batch)


def test_daily_parts_add_up_exactly(spark):
    # Made-up sales of numbered customers, others, and none.
    ids = ["CUST0000000000", "CUST0000000001", "CUST0000032768", "CUST0000032769", "CUST9999999999", "guest", "CUST1", None]
    rows = [(dt.date(2024, 1, 1 + i % 3) if i % 11 else None, ids[i * i % 8], None if i % 7 == 0 else i) for i in range(200)]
    sales = spark.createDataFrame(rows, "sale_date date, customer_id string, total int").withColumn("total", F.col("total").cast("decimal(12,2)"))
    from storeledger.streaming.metrics import daily_parts, daily_summary, summary_of_parts

    halves = daily_parts(sales.where("total < 90")).union(daily_parts(sales.where("total >= 90 OR total IS NULL")))
    assert same_rows(summary_of_parts(halves), daily_summary(sales))


def test_watermark_dedup_keeps_one_header_per_sale(spark, sf001):
    from storeledger.streaming.dedup import unique_sales_within_watermark

    work = new_run_dir(spark, "watermark-test")
    stage_topic_files(spark, read_table(spark, sf001, "sale_events"), f"{work}/topic", 3)
    q = (
        unique_sales_within_watermark(topic_file_stream(spark, f"{work}/topic"), "3 days")
        .writeStream.format("memory")
        .queryName("unique_within_watermark")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    out = spark.table("unique_within_watermark")
    # A sale kept twice must have copies that arrived more than the delay apart.
    repeats = out.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.timestamp_diff("SECOND", F.min("received_at"), F.max("received_at")).alias("spread"),
    )
    assert repeats.where((F.col("n") > 1) & (F.col("spread") <= 3 * 86400)).count() == 0
    valid_ids = P.event_sale_headers(spark, sf001).select("sale_id").distinct()
    assert out.select("sale_id").distinct().count() <= valid_ids.count()
    assert out.join(valid_ids, "sale_id", "left_anti").count() == 0


def test_drain_stops_on_request_and_on_idle(spark, sf001):
    from storeledger.streaming.drain import run_until_idle

    work = new_run_dir(spark, "drain-test")
    stage_topic_files(spark, read_table(spark, sf001, "sale_events"), f"{work}/topic", 2)
    ingest = SaleEventIngest(spark, f"{work}/out", IngestOptions(archive=False))
    stop = threading.Event()
    stop.set()
    q = ingest.start(topic_file_stream(spark, f"{work}/topic"), f"{work}/ck", available_now=False, processing_time="1 second")
    assert run_until_idle(q, idle_seconds=60, stop_event=stop).reason == "requested"
    assert not q.isActive

    resumed = SaleEventIngest(spark, f"{work}/out", IngestOptions(archive=False))
    q2 = resumed.start(topic_file_stream(spark, f"{work}/topic"), f"{work}/ck", available_now=False, processing_time="1 second")
    res = run_until_idle(q2, idle_seconds=3)
    assert res.reason == "idle"
    headers = resumed.read("headers").select(*E.HEADER_COLUMNS)
    assert same_rows(headers, P.accepted_headers(P.decoded_events(spark, sf001)).select(*E.HEADER_COLUMNS))


def test_looking_for_new_input_does_not_put_off_the_idle_stop():
    from types import SimpleNamespace

    from storeledger.streaming.drain import run_until_idle

    class AlwaysLooking(SimpleNamespace):
        """A query without input whose trigger is active whenever it is asked."""

        def stop(self):
            self.isActive = False

        def awaitTermination(self):
            assert not self.isActive

        def exception(self):
            return None

    looking = {"isTriggerActive": True, "isDataAvailable": False}
    query = AlwaysLooking(isActive=True, recentProgress=[], status=looking)
    guard = threading.Event()
    threading.Timer(5, guard.set).start()
    assert run_until_idle(query, idle_seconds=0.2, poll_seconds=0.05, stop_event=guard).reason == "idle"


def test_an_offset_range_in_several_files_is_one_micro_batch(spark):
    work = new_run_dir(spark, "files-test")
    # Made-up records; the second range has fewer of them than files.
    offsets = [*range(40), 99]
    sent = dt.datetime(2024, 1, 1)
    records = spark.createDataFrame([(n, 0, sent, bytearray(b"{}")) for n in offsets], TOPIC_SCHEMA)
    stage_topic_files(spark, records, f"{work}/topic", 2, events_per_file=5)
    files = spark.read.parquet(f"{work}/topic/chunk-00000").select(F.input_file_name()).distinct().count()
    assert files == 5
    seen = []
    query = (
        topic_file_stream(spark, f"{work}/topic")
        .writeStream.foreachBatch(lambda batch, _: seen.append(sorted(r["event_offset"] for r in batch.collect())))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert seen == [list(range(40)), [99]]


def test_a_larger_snapshot_is_replayed_in_more_micro_batches_not_larger_ones(spark, monkeypatch):
    work = new_run_dir(spark, "long-replay-test")
    sent = dt.datetime(2024, 1, 1)
    # Made-up records: only their number counts, so none is a valid event.
    records = spark.createDataFrame([(n, 0, sent, bytearray(b"{}")) for n in range(60)], TOPIC_SCHEMA)
    records.write.parquet(f"{work}/sale_events.parquet")
    monkeypatch.setattr("storeledger.sources.topic.EVENTS_PER_MICRO_BATCH", 10)
    ingest = P.run_topic_ingest(spark, work, IngestOptions(archive=False))
    sizes = spark.read.parquet(ingest.path("quarantine")).groupBy("batch_id").count()
    assert [r["count"] for r in sizes.collect()] == [10] * 6


def test_gaps_between_offsets_do_not_crowd_events_into_one_micro_batch(spark, monkeypatch):
    work = new_run_dir(spark, "gaps-test")
    sent = dt.datetime(2024, 1, 1)
    # Made-up records: only their number counts, so none is a valid event.
    offsets = [*range(59), 1_000_000]
    spark.createDataFrame([(n, 0, sent, bytearray(b"{}")) for n in offsets], TOPIC_SCHEMA).write.parquet(f"{work}/sale_events.parquet")
    monkeypatch.setattr("storeledger.sources.topic.EVENTS_PER_MICRO_BATCH", 10)
    ingest = P.run_topic_ingest(spark, work, IngestOptions(archive=False))
    stored = spark.read.parquet(ingest.path("quarantine"))
    assert [r["count"] for r in stored.groupBy("batch_id").count().collect()] == [10] * 6
    assert sorted(r["event_offset"] for r in stored.select("event_offset").collect()) == offsets


def test_a_large_archive_is_written_by_several_tasks(spark):
    ingest = SaleEventIngest(spark, new_run_dir(spark, "archive-test"))
    # Made-up payloads of a megabyte each.
    value = F.encode(F.concat(F.lit('{"note": "'), F.repeat(F.lit("x"), F.lit(1_000_000)), F.lit('"}')), "UTF-8")
    records = spark.range(0, 40, 1, 8).select(
        F.col("id").alias("event_offset"), F.lit(0).alias("topic_partition"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("received_at"), value.alias("value")
    )
    ingest.process_batch(records, 0)
    archived = ingest.read_archived_events()
    assert archived.count() == 40
    assert len(archived.inputFiles()) == 2


def test_second_stream_into_one_output_keeps_the_first_streams_sales(spark, sf001):
    work = new_run_dir(spark, "two-streams-test")
    stage_topic_files(spark, read_table(spark, sf001, "sale_events"), f"{work}/topic", 2)
    ingest = SaleEventIngest(spark, f"{work}/out", IngestOptions(archive=False))
    ingest.run_to_end(topic_file_stream(spark, f"{work}/topic"), f"{work}/first")
    first, quarantined = ingest.read("headers").collect(), ingest.read("quarantine").count()
    ingest.run_to_end(topic_file_stream(spark, f"{work}/topic"), f"{work}/second")
    assert sorted(map(repr, ingest.read("headers").collect())) == sorted(map(repr, first))
    events = read_table(spark, sf001, "sale_events").count()
    assert ingest.read("quarantine").count() == quarantined + events


def test_equal_offsets_in_two_partitions_are_two_events(spark):
    def event(offset, partition, sale_id):
        # Events made up for this test.
        body = f'{{"sale_id": "{sale_id}", "sale_time": "2024-01-01T10:00:00", "subtotal": 1, "tax": 0, "total": 1}}'
        return offset, partition, dt.datetime(2024, 1, 1, 10), bytearray(body.encode())

    topic = spark.createDataFrame(
        [event(0, 0, "A"), event(0, 1, "B"), event(1, 0, "B"), event(1, 1, "A"), event(2, None, "C")], TOPIC_SCHEMA
    )
    ranked = E.first_per_sale(E.event_headers(E.decode_events(topic))).where("first_of_sale")
    firsts = {(r["sale_id"], r["event_offset"], r["topic_partition"]) for r in ranked.collect()}
    assert ranked.count() == 3
    assert firsts == {("A", 0, 0), ("B", 0, 1), ("C", 2, None)}


def test_events_of_sales_stored_by_batch_loads_are_quarantined(spark, sf001):
    known = read_table(spark, sf001, "sales_raw").select("sale_id")
    ingest = P.run_topic_ingest(spark, sf001, IngestOptions(known_sales=known, archive=False))
    log, quarantine = ingest.read("unique_sales"), ingest.read("quarantine")
    rejected = log.where("not accepted").select("event_offset")
    assert rejected.count() > 0
    assert same_rows(rejected, quarantine.where("reason = 'duplicate_sale_id'").select("event_offset"))
    assert ingest.read("headers").join(known, "sale_id", "left_semi").count() == 0
    assert same_rows(log.where("accepted").select("event_offset"), ingest.read("headers").select("event_offset"))
