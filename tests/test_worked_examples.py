"""Small hand-built inputs with ties, nulls, rounding edges and repeated rows."""

import datetime as dt
from decimal import Decimal as Dm

from pyspark.sql import functions as F

from storeledger.operators import merge as M
from storeledger.operators import metrics as MX
from storeledger.operators import pricing as PR

SALES_SCHEMA = (
    "sale_id string, customer_id string, employee_id string, sale_date date, sale_time string, dept_id int, "
    "subtotal decimal(12,2), tax decimal(12,2), total decimal(12,2), payment_method string, store_id string, "
    "register_id string, items_count int"
)
ITEMS_SCHEMA = (
    "sale_id string, product_id string, quantity int, unit_price decimal(12,2), discount_percent decimal(5,2), "
    "item_total decimal(12,2)"
)


def d(s):
    return dt.date.fromisoformat(s)


def sales_rows():
    return [
        ("sale1", "cust2", "emp3", d("2024-01-02"), "09:00:00", 1001, Dm("10.00"), Dm("0.83"), Dm("10.83"), "Cash", "STORE01", "REG01", None),
        ("sale1", "cust2", "emp1", d("2024-01-01"), "18:00:00", 1002, Dm("20.00"), Dm("1.65"), Dm("21.65"), None, "STORE01", "REG02", None),
        ("sale1", "cust1", "emp2", d("2024-01-03"), "12:00:00", 1002, Dm("5.00"), Dm("0.41"), Dm("5.41"), None, "STORE02", "REG02", None),
        ("sale2", "cust1", "emp1", d("2024-01-01"), "10:00:00", 1001, Dm("40.00"), Dm("3.30"), Dm("43.30"), "Gift Card", "STORE01", "REG01", 7),
        ("sale3", "cust1", "emp1", d("2024-01-02"), "11:00:00", 1001, Dm("8.00"), Dm("0.66"), Dm("8.66"), "Cash", "STORE01", "REG01", None),
    ]


def items_rows():
    return [
        ("sale1", "prod1", 2, Dm("5.00"), None, Dm("10.00")),
        ("sale1", "prod2", 1, Dm("25.00"), None, Dm("25.00")),
        ("sale2", "prod1", 10, Dm("4.00"), Dm("0.20"), Dm("40.00")),
    ]


def test_merge_takes_modes_min_date_and_time_and_sums(spark):
    sales = spark.createDataFrame(sales_rows(), SALES_SCHEMA)
    items = spark.createDataFrame(items_rows(), ITEMS_SCHEMA)
    got = {r.sale_id: r for r in M.merge_sales(sales, items).collect()}
    s1 = got["sale1"]
    assert (s1.customer_id, s1.employee_id, s1.sale_date, s1.sale_time, s1.dept_id) == (
        "cust2", "emp1", d("2024-01-01"), "09:00:00.000000", 1002)
    assert (s1.subtotal, s1.tax, s1.total) == (Dm("35.00"), Dm("2.89"), Dm("37.89"))
    assert (s1.payment_method, s1.store_id, s1.register_id) == ("Cash", "STORE01", "REG02")
    assert {k: v.items_count for k, v in got.items()} == {"sale1": 2, "sale2": 1, "sale3": None}


def test_merge_is_idempotent_on_merged_rows(spark):
    sales = spark.createDataFrame(sales_rows(), SALES_SCHEMA)
    items = spark.createDataFrame(items_rows(), ITEMS_SCHEMA)
    once = M.merge_sales(sales, items)
    twice = M.merge_sales(once, items)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_daily_and_department_metrics(spark):
    merged = M.merge_sales(spark.createDataFrame(sales_rows(), SALES_SCHEMA), spark.createDataFrame(items_rows(), ITEMS_SCHEMA))
    daily = {r.day_date: tuple(r)[1:] for r in MX.metrics_daily(merged).collect()}
    assert daily[d("2024-01-01")] == (2, Dm("81.19"), Dm("40.60"), 2)
    assert daily[d("2024-01-02")] == (1, Dm("8.66"), Dm("8.66"), 1)
    deps = spark.createDataFrame([(1001, "Electronics"), (1002, "Clothing")], "dept_id int, name string")
    share = {(r.dept_id, r.report_date): r.market_share for r in MX.metrics_department(merged, deps).collect()}
    assert share[(1001, d("2024-01-01"))] == Dm("0.5333")
    assert share[(1002, d("2024-01-01"))] == Dm("0.4667")
    assert share[(1001, d("2024-01-02"))] == Dm("1.0000")


def test_product_metrics(spark):
    merged = M.merge_sales(spark.createDataFrame(sales_rows(), SALES_SCHEMA), spark.createDataFrame(items_rows(), ITEMS_SCHEMA))
    products = spark.createDataFrame([("prod1", "P1", "c", 1001), ("prod2", "P2", "c", 1002)], "product_id string, name string, category string, dept_id int")
    got = {r.product_id: r for r in MX.metrics_product(spark.createDataFrame(items_rows(), ITEMS_SCHEMA), merged, products).collect()}
    p1 = got["prod1"]
    assert (p1.units_sold, p1.total_sales, p1.avg_price, p1.transaction_count, p1.revenue_per_unit) == (12, Dm("50.00"), Dm("4.50"), 2, Dm("4.17"))
    p2 = got["prod2"]
    assert (p2.units_sold, p2.total_sales, p2.avg_price, p2.transaction_count, p2.revenue_per_unit) == (1, Dm("25.00"), Dm("25.00"), 1, Dm("25.00"))


def test_pricing_rounds_twice_and_basket_rounds_tax_once(spark):
    items = spark.createDataFrame(
        [("b", "p1", 3, None, Dm("0.15"), None), ("b", "p2", 2, None, Dm("0.50"), None), ("b", "p3", 2, None, None, None)],
        ITEMS_SCHEMA,
    )
    products = spark.createDataFrame([("p1", Dm("19.99")), ("p2", Dm("5.35")), ("p3", Dm("4.00")), ("p3", Dm("9.00"))], "product_id string, price decimal(12,2)")
    priced = {r.product_id: (r.unit_price, r.item_total) for r in PR.price_line_items(items, products).collect()}
    assert priced == {"p1": (Dm("16.99"), Dm("50.97")), "p2": (Dm("2.68"), Dm("5.36")), "p3": (Dm("4.00"), Dm("8.00"))}
    lines = PR.price_line_items(items, products)
    b = PR.basket_totals(lines).first()
    assert (b.line_subtotal, b.line_tax, b.line_total, b.line_count) == (Dm("64.33"), Dm("5.31"), Dm("69.64"), 3)


def test_time_validity_and_normalisation(spark):
    from storeledger.functions.times import normalize_time_text

    rows = [("09:00:00",), ("23:59:59.5",), ("24:00:00",), ("",), (None,), ("12:00",), ("12:00:00.1234567",), ("07:05:03.123456",), ("12:00:00\n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(normalize_time_text("t")).collect()]
    assert got == ["09:00:00.000000", "23:59:59.500000", None, None, None, None, None, "07:05:03.123456", None]


def test_duplicate_key_stats_counts_null_key_once(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "sale_id string")
    r = M.duplicate_key_stats(df).first()
    assert (r.total_rows, r.distinct_keys, r.duplicate_rows, r.keys_repeated, r.has_duplicates) == (5, 3, 2, 2, True)


def test_exact_half_up_ratio_on_large_counts(spark):
    from storeledger.functions.money import ratio_half_up

    # 0.005 exactly at the third place must round up; a decimal quotient at
    # reduced scale would round 1000000.01/20000002 differently.
    df = spark.createDataFrame([(Dm("0.05"), 10), (Dm("-0.05"), 10), (Dm("1000000.01"), 20000002)], "s decimal(20,2), n bigint")
    got = [r[0] for r in df.select(ratio_half_up("s", "n", 2, 10)).collect()]
    assert got == [Dm("0.01"), Dm("-0.01"), Dm("0.05")]


def test_ratio_matches_decimal_half_up_on_random_values(spark):
    import random
    from decimal import ROUND_HALF_UP

    from storeledger.functions.money import ratio_half_up

    rng = random.Random(11)
    rows = []
    for _ in range(2000):
        cents = rng.choice([rng.randint(-10**9, 10**9), rng.randint(-500, 500), rng.randint(0, 10**12)])
        n = rng.choice([rng.randint(1, 9), rng.randint(1, 10**7), 0])
        rows.append((Dm(cents) / 100, n))
    df = spark.createDataFrame(rows, "s decimal(20,2), n bigint")
    got = [tuple(r) for r in df.select("s", "n", ratio_half_up("s", "n", 2, 18).alias("a"), ratio_half_up("s", F.col("n").cast("decimal(20,2)"), 4, 18, 2, 2, times=100).alias("p")).collect()]
    for s, n, a, p in got:
        if n == 0:
            assert a is None and p is None
            continue
        assert a == (s / Dm(n)).quantize(Dm("0.01"), rounding=ROUND_HALF_UP)
        assert p == (s * 100 / Dm(n)).quantize(Dm("0.0001"), rounding=ROUND_HALF_UP)
