"""Reports over events and lines, against plain Python over the same rows."""

from collections import defaultdict
from datetime import datetime, time

import pytest

from storeledger.common import read_table
from storeledger.plans import analytics, events, sales


@pytest.fixture(params=["sf001", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_late_event_report(spark, root):
    days = defaultdict(lambda: [0] * 5 + [None])
    received = {r.event_offset: r.received_at for r in read_table(spark, root, "sale_events").collect()}
    for r in events.event_sale_headers(spark, root).collect():
        delay = received[r.event_offset] - datetime.combine(r.sale_date, time.fromisoformat(r.sale_time))
        seconds, day = delay.total_seconds(), days[r.sale_date]
        day[0] += 1
        day[1 if 0 <= seconds < 60 else 2 if 60 <= seconds < 3600 else 3 if 3600 <= seconds < 86400 else 4] += 1
        day[5] = seconds if day[5] is None else max(day[5], seconds)
    expected = {(day, *counts[:5], int(counts[5])) for day, counts in days.items()}
    assert {tuple(r) for r in events.late_event_report(spark, root).collect()} == expected


def test_stream_batch_reconciliation(spark, root):
    stream = {r.sale_id: r for r in events.accepted_headers(events.decoded_events(spark, root)).collect()}
    merged = sales.merged_sales(spark, root).collect()
    batch = {r.sale_id: r for r in merged if r.sale_id is not None}
    expected = [(None, "batch_only", None, None)] * (len(merged) - len(batch))
    for sale_id in stream.keys() | batch.keys():
        s, b = stream.get(sale_id), batch.get(sale_id)
        if s and b:
            difference = None if s.total is None or b.total is None else s.total - b.total
            expected.append((sale_id, "both", difference, s.customer_id == b.customer_id))
        else:
            expected.append((sale_id, "stream_only" if s else "batch_only", None, None))
    found = [tuple(r) for r in events.stream_batch_reconciliation(spark, root).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_unsold_products(spark, root):
    sold = {r.product_id for r in read_table(spark, root, "sale_items_raw").select("product_id").collect()}
    sold |= {r.product_id for r in events.event_sale_items(spark, root).collect()}
    rows = defaultdict(list)
    for r in read_table(spark, root, "products").collect():
        rows[r.product_id].append(r)
    smallest = lambda values: min((v for v in values if v is not None), default=None)
    expected = {
        (product, smallest(r.dept_id for r in same), smallest(r.date_added for r in same))
        for product, same in rows.items()
        if product is not None and product not in sold and any(r.is_active is not False for r in same)
    }
    assert {tuple(r) for r in analytics.unsold_products(spark, root).collect()} == expected


def test_assembled_events_hold_the_landed_lines(spark, root):
    lines = defaultdict(list)
    for r in read_table(spark, root, "sale_items_raw").collect():
        lines[r.sale_id].append((r.product_id, r.quantity, r.unit_price, r.discount_percent, r.item_total))
    nulls_first = lambda line: [(v is not None, v) if v is not None else (False,) for v in line]
    assembled = events.assemble_sale_events(spark, root).collect()
    assert len(assembled) == sales.merged_sales(spark, root).count()
    for r in assembled:
        expected = sorted(lines[r.sale_id], key=nulls_first) if r.sale_id is not None else []
        assert [tuple(i) for i in r["items"]] == expected
        assert r.items_count == len(expected)
