"""Lookups by customer, sale and product: the same answers as a search of all rows, from few of them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storeledger.common import new_run_dir, read_table
from storeledger.plans.lookups import LOOKUP_KEYS, SalesLookup, warehouse_lookups
from storeledger.plans.sales import merged_sales


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_answers_are_those_of_a_search_of_all_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    sales = {r.sale_id: r for r in merged_sales(spark, root).collect() if r.sale_id is not None}
    lines = read_table(spark, root, "sale_items_raw").collect()
    with_lines = {r.sale_id for r in lines}
    rows = [(r.sale_id, getattr(sales.get(r.sale_id), "sale_date", None), getattr(sales.get(r.sale_id), "customer_id", None), r.product_id, r.quantity, r.item_total) for r in lines]
    bare = [(s.sale_id, s.sale_date, s.customer_id, None, None, None) for s in sales.values() if s.sale_id not in with_lines]
    counted = {"customer": [s.customer_id for s in sales.values()], "sale": [r.sale_id for r in lines], "product": [r.product_id for r in lines]}
    expected = Counter()
    for number, (lookup, values) in enumerate(counted.items()):
        counts = Counter(v for v in values if v is not None)
        asked = {min(counts, key=lambda v: (counts[v], v)), min(counts, key=lambda v: (-counts[v], v))}
        place = (2, 0, 3)[number]
        expected.update((lookup, v, *row) for v in asked for row in rows + (bare if lookup == "customer" else []) if row[place] == v)
    assert Counter(map(tuple, warehouse_lookups(spark, root).collect())) == expected


def rows_read(df):
    """Rows that the scans of a query give after leaving out files and row groups."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_rare_value_is_found_in_a_small_part_of_the_rows(spark):
    rng = random.Random(18)
    n = 60_000
    lines = [(f"S{rng.randrange(20_000):06d}", f"P{rng.randrange(5000):05d}" if i % 10 else "P00000", 1, None) for i in range(n)]
    ids = sorted({sale for sale, *_ in lines})
    sales = spark.createDataFrame([(s, f"C{rng.randrange(4000):05d}", 1) for s in ids], "sale_id string, customer_id string, items_count int")
    sales = sales.withColumn("sale_date", F.lit("2024-01-01").cast("date"))
    table = spark.createDataFrame(lines, "sale_id string, product_id string, quantity int, item_total decimal(12,2)")
    stored = SalesLookup(spark, new_run_dir(spark, "lookup-test"))
    stored.store(sales, table, files=64)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for lookup, value in (("sale", ids[777]), ("product", "P01234"), ("customer", "C01234")):
            found = stored.find(lookup, value)
            assert rows_read(found) < 0.35 * n, lookup
            assert found.where(F.col(LOOKUP_KEYS[lookup]) == value).count() == found.count()
        assert stored.find("product", "P00000").count() == sum(p == "P00000" for _, p, *_ in lines)
        assert rows_read(stored.find("customer", "C99999")) == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
