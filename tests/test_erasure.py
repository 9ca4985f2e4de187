"""Erasing dormant customers: nothing of them stays, everything else does."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from storeledger.common import read_table
from storeledger.plans import erasure


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_dormant_customers_are_erased_everywhere(spark, request, folder):
    root, since = request.getfixturevalue(folder), dt.date(2024, 1, 1)
    stores = erasure.stored_customers(spark, root)
    stored = {
        "customers": lambda: spark.read.parquet(stores.customers_path),
        "sales_fact": lambda: spark.read.parquet(stores.sales_path),
        "event_archive": lambda: stores.ingest.read_archived_events().withColumn("event", F.to_json("event")),
        "event_quarantine": lambda: stores.ingest.spark.read.parquet(stores.ingest.path("quarantine")),
    }
    before = {name: read().collect() for name, read in stored.items()}
    alive = {r.customer_id for r in before["customers"] if any(d is not None and d >= since for d in (r.join_date, r.last_purchase_date))}
    alive |= {r.customer_id for r in before["sales_fact"] if r.sale_date is not None and r.sale_date >= since} | {"CUST0000000000", None}
    dormant = {r.customer_id for r in before["customers"]} - alive
    assert dormant

    def expected(name, r):
        if name == "customers":
            return [] if r.customer_id in dormant else [r]
        values = r.asDict()
        if name == "sales_fact" and r.customer_id in dormant:
            values["customer_id"] = None
        if name == "event_archive" and json.loads(r.event).get("customer_id") in dormant:
            values["event"] = re.sub(r'"customer_id":"[^"]*"', '"customer_id":null', r.event)
        found = re.search(r'"customer_id"\s*:\s*"([^"]*)"', r.payload or "") if name == "event_quarantine" else None
        if found and found[1] in dormant:
            values["payload"] = None
        return [type(r)(**values)]

    report = {r.store: (r.rows_before, r.rows_erased, r.rows_after) for r in erasure.erase_dormant(stores, "2024-01-01").collect()}
    for name, rows in before.items():
        wanted = [new for r in rows for new in expected(name, r)]
        assert sorted(map(repr, stored[name]().collect())) == sorted(map(repr, wanted)), name
        changed = len(rows) - len(wanted) if name == "customers" else sum(new != r for new, r in zip(wanted, rows, strict=True))
        assert report[name] == (len(rows), changed, len(wanted)), name
    assert [r.rows_erased for r in erasure.erase_dormant(stores, "2024-01-01").collect()] == [0] * 4
    assert read_table(spark, root, "customers").count() == len(before["customers"])
