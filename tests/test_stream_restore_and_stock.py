"""Tables rebuilt from the archive, and stock followed through the stream."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeledger.common import new_run_dir, read_table
from storeledger.operators import events as E
from storeledger.plans import events as P
from storeledger.schemas import TOPIC_SCHEMA
from storeledger.streaming.ingest import IngestOptions, SaleEventIngest
from storeledger.streaming.stock import first_shortages, read_stock_alerts


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_tables_are_restored_from_the_archive(spark, request, folder):
    written = P.run_topic_ingest(spark, request.getfixturevalue(folder))
    restored = SaleEventIngest(spark, new_run_dir(spark, "restore-test"))
    for _ in range(2):
        restored.restore_from(written)
        columns = [*E.HEADER_COLUMNS, "event_offset", "topic_partition", "received_at", "batch_id"]
        for table, names in {"headers": columns, "items": [*E.ITEM_COLUMNS, "batch_id"]}.items():
            a, b = (spark.read.parquet(i.path(table)).select(*names) for i in (written, restored))
            assert rows(a) == rows(b)


def test_each_micro_batch_is_restored_by_itself(spark):
    def event(offset, sale_id):
        # Events made up for this test.
        body = f'{{"sale_id": "{sale_id}", "sale_time": "2024-01-01T10:00:00", "subtotal": 1, "tax": 0, "total": 1}}'
        return offset, 0, dt.datetime(2024, 1, 1, 10), bytearray(body.encode())

    written = SaleEventIngest(spark, new_run_dir(spark, "two-topics-test"))
    # Both streams have an event 1; only the second one's repeats a sale.
    for stream, events in {"first": [event(0, "A"), event(1, "B")], "second": [event(0, "C"), event(1, "A")]}.items():
        written.process_batch(spark.createDataFrame(events, TOPIC_SCHEMA), 0, stream)
    restored = SaleEventIngest(spark, new_run_dir(spark, "restore-test"))
    restored.restore_from(written)
    assert sorted(r["sale_id"] for r in restored.read("headers").collect()) == ["A", "B", "C"]


def alerts_one_by_one(spark, root):
    """The alerts found by walking through the accepted events in order."""
    products = {}
    for r in read_table(spark, root, "products").collect():
        if r.is_active is not False and None not in (r.stock, r.reorder_level, r.product_id):
            stock, level = products.get(r.product_id, (r.stock, r.reorder_level))
            products[r.product_id] = min(stock, r.stock), max(level, r.reorder_level)
    watched = {p for p, (stock, level) in products.items() if stock > level}
    stock = {p: products[p][0] for p in watched}
    decoded = P.decoded_events(spark, root)
    accepted = {r.event_offset: r.received_at for r in P.accepted_headers(decoded).collect()}
    sold = {}
    for r in E.event_items(decoded).collect():
        if r.event_offset in accepted and r.product_id in watched:
            sold.setdefault((r.event_offset, r.product_id), []).append(r.quantity or 0)
    found = {}
    for (offset, product), units in sorted(sold.items()):
        stock[product] -= sum(units)
        if stock[product] <= products[product][1] and product not in found:
            found[product] = (product, offset, accepted[offset], stock[product], products[product][1])
    return sorted(found.values())


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_stock_alerts_equal_a_walk_through_the_events(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert sorted(map(tuple, P.stream_stock_alerts(spark, root).collect())) == alerts_one_by_one(spark, root)


def test_alerts_do_not_depend_on_the_batches(spark, sf001):
    products = read_table(spark, sf001, "products").groupBy("product_id").agg(F.min("stock").alias("stock"))
    stock = products.select("product_id", "stock", (F.col("stock") - 3).cast("int").alias("reorder_level"))
    found = [
        rows(read_stock_alerts(P.run_topic_ingest(spark, sf001, IngestOptions(stock=stock, archive=False), micro_batches=n)))
        for n in (1, 3)
    ]
    assert found[0] == found[1] != []


def test_first_shortage_across_stretches_and_returns(spark):
    levels = spark.createDataFrame(
        [("a", 10, 4, True), ("b", 10, 4, True), ("c", 10, 4, False)], "product_id string, stock long, reorder_level int, watched boolean"
    )
    sold = spark.createDataFrame(
        [("a", 5, 5), ("a", 10_001, -2), ("a", 20_000, 3), ("a", 20_001, -9), ("b", 7, 5), ("c", 1, 9)],
        "product_id string, event_offset long, units long",
    )
    assert [tuple(r) for r in first_shortages(levels, sold).collect()] == [("a", 20_000, 4, 4)]
