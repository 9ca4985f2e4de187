"""Event decoding against a plain-Python decoder that follows the validity rules one by one."""

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.common import read_table
from storeledger.operators import events as E
from storeledger.plans import events as P

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\Z")
WS = b" \t\n\r"


def _reject(_):
    raise ValueError("not JSON")


def _no_dup_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return (isinstance(v, (int, Decimal)) and not isinstance(v, bool))


def plain_python_reason(value):
    if value is None or value.strip(WS) == b"":
        return "empty", None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text.strip(" \t\n\r"), parse_float=Decimal, parse_constant=_reject, object_pairs_hook=_no_dup_keys)
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    sid = obj.get("sale_id")
    if not isinstance(sid, str) or sid == "":
        return "missing_sale_id", obj
    st = obj.get("sale_time")
    ok_time = isinstance(st, str) and ISO.match(st)
    if ok_time:
        try:
            dt.datetime.fromisoformat(st[:26])
        except ValueError:
            ok_time = False
    if not ok_time:
        return "bad_sale_time", obj
    dept = obj.get("dept_id")
    if dept is not None and not (_is_int(dept) and -(2**31) <= dept < 2**31):
        return "bad_dept_id", obj
    if not all(_is_num(obj.get(k)) for k in ("subtotal", "tax", "total")):
        return "missing_amount", obj
    return None, obj


def cents(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reasons_and_headers_match_a_plain_python_decoder(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = spark.read.parquet(os.path.join(root, "sale_events.parquet")).collect()
    decoded = {r.event_offset: r for r in E.decode_events(spark.read.parquet(os.path.join(root, "sale_events.parquet"))).select("event_offset", "reason").collect()}
    headers = {r.event_offset: r for r in P.event_sale_headers(spark, root).collect()}
    expected_valid = 0
    for r in rows:
        reason, obj = plain_python_reason(None if r.value is None else bytes(r.value))
        assert decoded[r.event_offset].reason == reason, (r.event_offset, bytes(r.value)[:200])
        if reason is None:
            expected_valid += 1
            h = headers[r.event_offset]
            ts = dt.datetime.fromisoformat(obj["sale_time"])
            assert h.sale_id == obj["sale_id"]
            assert h.sale_date == ts.date()
            assert h.sale_time == ts.strftime("%H:%M:%S.%f")
            assert (h.subtotal, h.tax, h.total) == (cents(obj["subtotal"]), cents(obj["tax"]), cents(obj["total"]))
            assert h.dept_id == obj.get("dept_id")
    assert len(headers) == expected_valid


def test_bad_payloads_each_get_their_reason(spark):
    # Payloads made up for the test, one per rule.
    cases = [
        (b"", "empty"),
        (b"   \n", "empty"),
        (b'{"sale_id": "S1", "sale_time": "2024-01-01T10:00:00"', "malformed"),
        (b"\xff\xfe{}", "malformed"),
        (b"[1, 2]", "malformed"),
        (b'{"sale_time": "2024-01-01T10:00:00", "subtotal": 1, "tax": 0, "total": 1}', "missing_sale_id"),
        (b'{"Sale_ID": "S1", "sale_time": "2024-01-01T10:00:00", "subtotal": 1, "tax": 0, "total": 1}', "missing_sale_id"),
        (b'{"sale_id": "", "sale_time": "2024-01-01T10:00:00", "subtotal": 1, "tax": 0, "total": 1}', "missing_sale_id"),
        (b'{"sale_id": "S1", "sale_time": "2024-13-01T10:00:00", "subtotal": 1, "tax": 0, "total": 1}', "bad_sale_time"),
        (b'{"sale_id": "S1", "sale_time": "2024-01-01", "subtotal": 1, "tax": 0, "total": 1}', "bad_sale_time"),
        (b'{"sale_id": "S1", "sale_time": "2024-01-01T10:00:00", "dept_id": "1001", "subtotal": 1, "tax": 0, "total": 1}', "bad_dept_id"),
        (b'{"sale_id": "S1", "sale_time": "2024-01-01T10:00:00", "dept_id": 1001, "subtotal": "1", "tax": 0, "total": 1}', "missing_amount"),
        (b'  {"sale_id": "S1", "sale_time": "2024-01-01T10:00:00.123456", "dept_id": null, "subtotal": 2.675, "tax": 0, "total": 2.675}  ', None),
    ]
    df = spark.createDataFrame(
        [(i, 0, dt.datetime(2024, 1, 1), v) for i, (v, _) in enumerate(cases)],
        "event_offset bigint, topic_partition int, received_at timestamp_ntz, value binary",
    )
    got = {r.event_offset: r.reason for r in E.decode_events(df).collect()}
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]
    h = E.event_headers(E.decode_events(df)).first()
    assert (h.subtotal, h.sale_time, h.dept_id) == (Decimal("2.68"), "10:00:00.123456", None)


def test_items_explode_with_null_elements_and_empty_lists(spark):
    # Events made up for the test.
    base = '"sale_time": "2024-01-01T10:00:00", "subtotal": 1, "tax": 0, "total": 1'
    cases = [
        '{"sale_id": "A", %s, "items": [{"product_id": "p", "quantity": 2, "unit_price": 1.005, "discount_percent": 0.125, "item_total": 2.01}, null]}' % base,
        '{"sale_id": "B", %s, "items": []}' % base,
        '{"sale_id": "C", %s}' % base,
        '{"sale_id": "D", %s, "items": null}' % base,
    ]
    df = spark.createDataFrame(
        [(i, 0, dt.datetime(2024, 1, 1), c.encode()) for i, c in enumerate(cases)],
        "event_offset bigint, topic_partition int, received_at timestamp_ntz, value binary",
    )
    items = E.event_items(E.decode_events(df)).orderBy(F.col("product_id").asc_nulls_last()).collect()
    assert [(r.sale_id, r.product_id, r.quantity, r.unit_price, r.discount_percent, r.item_total) for r in items] == [
        ("A", "p", 2, Decimal("1.01"), Decimal("0.13"), Decimal("2.01")),
        ("A", None, None, None, None, None),
    ]


def test_encoded_events_decode_back_to_the_sale(spark, sf001):
    from storeledger.common import read_table
    from storeledger.plans.sales import merged_sales

    merged = merged_sales(spark, sf001)
    msgs = E.encode_sale_events(merged, read_table(spark, sf001, "sale_items_raw"))
    topic = msgs.select(
        F.monotonically_increasing_id().alias("event_offset"),
        F.lit(0).alias("topic_partition"),
        F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("binary").alias("value"),
    )
    decoded = E.decode_events(topic)
    back = E.event_headers(decoded).select(*E.HEADER_COLUMNS)
    expected = merged.where(F.col("sale_date").isNotNull() & F.col("sale_time").isNotNull())
    # A sale whose amounts are null is published, but decoding sets it aside as missing_amount.
    decodable = expected.where(F.col("subtotal").isNotNull() & F.col("tax").isNotNull() & F.col("total").isNotNull())
    assert back.exceptAll(decodable).count() == 0
    assert decodable.exceptAll(back).count() == 0
    reasons = {r.reason for r in decoded.where(F.col("reason").isNotNull()).select("reason").distinct().collect()}
    assert reasons <= {"missing_amount"}
    assert msgs.count() == expected.count()


def test_decoding_cleans_text_and_looks_up_fields_once(spark, sf001):
    plan = E.decode_events(read_table(spark, sf001, "sale_events"))._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(step) for step in ("makeValid", "$.sale_id", "$.dept_id")] == [1, 1, 1]
