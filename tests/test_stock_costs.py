"""FIFO costs and purchase orders against plain Python over the same movements."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from storeledger.common import new_run_dir, read_table
from storeledger.operators import costing
from storeledger.plans import analytics, stock


def fifo(rows):
    """Units out, units without cost and cost by product, month and kind; and the units left by product and cost."""
    sides = defaultdict(lambda: ([], []))
    first = lambda v: (v is not None, v) if v is not None else (False,)
    for r in rows:
        kind = r.transaction_type.strip(" ").upper()
        sign = {"RECEIVE": 1, "RETURN": 1, "ADJUST": 1, "PICK": -1, "WRITE_OFF": -1}.get(kind, 0) * r.quantity
        if r.product_id is not None and sign:
            key = (first(r.transaction_date), first(r.transaction_time), first(r.transaction_id), kind, first(r.unit_cost))
            sides[r.product_id][sign < 0].extend([(key, r.transaction_date, kind, r.unit_cost)] * abs(r.quantity))
    out, left = defaultdict(lambda: [0, 0, Decimal(0)]), Counter()
    for product, (came, went) in sides.items():
        came.sort(key=lambda u: u[0])
        went.sort(key=lambda u: u[0])
        for n, (_, date, kind, _) in enumerate(went):
            total, cost = out[product, date.replace(day=1), kind], came[n][3] if n < len(came) else None
            total[0] += 1
            total[1] += cost is None
            total[2] += cost or 0
        left.update((product, u[3]) for u in came[len(went) :])
    return {(*k, *v) for k, v in out.items()}, left


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("block", [7, costing.BLOCK_UNITS])
def test_units_out_cost_what_the_same_units_in_had_cost(spark, request, monkeypatch, folder, block):
    root = request.getfixturevalue(folder)
    monkeypatch.setattr(costing.matched_units, "__defaults__", (block,))
    out = new_run_dir(spark, "fifo-test")
    got = {tuple(r) for r in stock.inventory_fifo_cost(spark, root, out).collect()}
    expected, left = fifo(read_table(spark, root, "inventory_transactions").collect())
    assert got == expected
    assert {(r.product_id, r.unit_cost): r.units for r in spark.read.parquet(f"{out}/stock_layers").collect()} == dict(left)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_every_product_to_order_is_in_one_order(spark, request, folder):
    root = request.getfixturevalue(folder)
    movements = read_table(spark, root, "inventory_transactions").collect()
    since, used = max(r.transaction_date for r in movements) - dt.timedelta(days=28), Counter()
    for r in movements:
        if r.transaction_type.strip(" ").upper() == "PICK" and r.transaction_date > since:
            used[r.product_id] += r.quantity
    known = defaultdict(lambda: (set(), set()))
    for r in read_table(spark, root, "products").collect():
        known[r.product_id][0].add(r.supplier_id)
        known[r.product_id][1].add(r.cost)
    smallest = lambda values: min((v for v in values if v is not None), default=None)
    names = {r.supplier_id: r.name for r in read_table(spark, root, "suppliers").collect()}
    orders, unknown = defaultdict(list), set()
    for r in analytics.reorder_alerts(spark, root).collect():
        units, supplier = r.shortfall + used[r.product_id], smallest(known[r.product_id][0])
        if units > 0:
            orders[supplier].append((r.product_id, units, smallest(known[r.product_id][1]))) if supplier in names else unknown.add(r.product_id)
    out = new_run_dir(spark, "orders-test")
    got = {r.supplier_id: r for r in stock.supplier_purchase_orders(spark, root, out).collect()}
    assert set(got) == set(orders)
    for supplier, items in orders.items():
        r = got[supplier]
        assert [tuple(i) for i in r["items"]] == sorted(items) and r.supplier_name == names[supplier]
        assert (r.order_units, r.order_total) == (sum(u for _, u, _ in items), sum(u * (c or 0) for _, u, c in items))
    assert {r.product_id for r in spark.read.parquet(f"{out}/without_supplier").collect()} == unknown
