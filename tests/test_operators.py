"""Operators without a SQL statement, checked against brute-force versions on small built inputs."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from storeledger.operators import assignment as AS
from storeledger.operators import dimensions as D


def test_management_chain_matches_a_walk(spark):
    # Made-up reporting lines: a chain, a self-loop, a two-cycle, a broken link and a tail into a loop.
    emp = {"e1": None, "e2": "e1", "e3": "e2", "e4": "e4", "e5": "e6", "e6": "e5", "e7": "ghost", "e8": "e7", "e9": "e5"}
    df = spark.createDataFrame(list(emp.items()), "employee_id string, reports_to string")
    got = {r.employee_id: (r.depth, r.top_id, r.status) for r in D.management_chain(df).collect()}
    for e in emp:
        seen, cur, depth = {e}, e, 0
        while True:
            nxt = emp[cur]
            if nxt is None:
                exp = (depth, cur, "ok")
                break
            if nxt not in emp:
                exp = (depth, cur, "broken")
                break
            if nxt in seen:
                exp = (None, None, "loop")
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
        assert got[e] == exp, e


def test_job_levels_and_codes(spark):
    titles = spark.createDataFrame([("Senior Director",), ("Lead Consultant",), ("Senior Clerk",), ("Cashier",), (None,), ("  store MANAGER ",)], "job_title string")
    from storeledger.functions.codes import job_level, product_code

    assert [r[0] for r in titles.select(job_level("job_title")).collect()] == ["manager", "lead", "specialist", "associate", None, "manager"]
    codes = spark.createDataFrame([(1001, 7), (9999, 1234567), (None, 5), (1004, None)], "d int, n bigint")
    assert [r[0] for r in codes.select(product_code("d", "n")).collect()] == ["ELEC-000007", "MISC-1234567", "MISC-000005", None]


def _employees(spark):
    rows = [
        ("E1", 1001, False, None), ("E2", 1001, False, None), ("E3", 1001, True, None), ("E4", 1002, None, None),
        ("E5", 1002, False, dt.date(2030, 1, 1)), ("E6", None, False, None), ("E7", 1003, False, None),
    ]
    return spark.createDataFrame(rows, "employee_id string, dept_id int, is_manager boolean, termination_date date").withColumn("job_title", F.lit("Clerk"))


def test_assign_staff_follows_the_rule_and_is_reproducible(spark):
    sales = spark.createDataFrame(
        [(f"S{i}", d) for i, d in enumerate([1001, 1002, 1003, None, 1001, 1002] * 30)] + [("S0", 1002)], "sale_id string, dept_id int"
    )
    got = AS.assign_staff(sales, _employees(spark)).collect()
    eligible = {"E1": 1001, "E2": 1001, "E7": 1003}
    assert len(got) == sales.select("sale_id").distinct().count()
    for r in got:
        assert r.employee_id in eligible
        if r.dept_id in (1001, 1003):
            assert eligible[r.employee_id] == r.dept_id
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = AS.assign_staff(sales.repartition(5), _employees(spark)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_sample_basket_products_counts_and_membership(spark):
    products = spark.createDataFrame(
        [(f"P{d}-{i}", d) for d in (1001, 1002) for i in range(3 if d == 1002 else 25)], "product_id string, dept_id int"
    )
    departments = spark.createDataFrame([(1001,), (1002,), (1003,)], "dept_id int")
    sales = spark.createDataFrame([(f"S{i}", [1001, 1002, 1003][i % 3]) for i in range(90)], "sale_id string, dept_id int")
    items = spark.createDataFrame([(f"S{i}", "x") for i in range(90) for _ in range(i % 14)], "sale_id string, product_id string")
    got = AS.sample_basket_products(sales, items, products, departments).collect()
    per = {}
    for r in got:
        per.setdefault(r.sale_id, []).append(r.product_id)
    for i in range(90):
        picks = per[f"S{i}"]
        assert len(picks) == len(set(picks))
        k = i % 14
        dept = [1001, 1002, 1003][i % 3]
        if dept == 1001:
            assert len(picks) == min(max(k, 1), 10) and all(p.startswith("P1001") for p in picks)
        elif dept == 1002:
            assert len(picks) == min(max(k, 1), 3) and all(p.startswith("P1002") for p in picks)
        else:
            assert len(picks) == min(max(k, 1), 10)


def test_weighted_assignment_shares_are_within_four_standard_errors(spark):
    n = 40000
    sales = spark.range(n).select(F.format_string("S%08d", "id").alias("sale_id"), F.lit(None).cast("string").alias("payment_method"))
    got = {r.dept_id: r["count"] for r in AS.weighted_department_assignment(sales).groupBy("dept_id").count().collect()}
    for dept, w in AS.DEPARTMENT_WEIGHTS:
        p = w / 100
        assert abs(got.get(dept, 0) / n - p) <= 4 * math.sqrt(p * (1 - p) / n)
    pay = {r.payment_method: r["count"] for r in AS.weighted_payment_assignment(sales).groupBy("payment_method").count().collect()}
    for m, p in AS.PAYMENT_WEIGHTS:
        assert abs(pay.get(m, 0) / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_assign_customers_picks_existing_ids_uniformly(spark):
    customers = spark.createDataFrame([(f"C{i}",) for i in range(20)] + [("C3",)], "customer_id string")
    sales = spark.range(20000).select(F.format_string("S%06d", F.col("id") % 7000).alias("sale_id"), F.lit(None).cast("string").alias("customer_id"))
    got = AS.assign_customers(sales, customers)
    assert got.count() == 20000
    assert got.select("sale_id", "ordinal").distinct().count() == 20000
    counts = {r.customer_id: r["count"] for r in got.groupBy("customer_id").count().collect()}
    assert set(counts) == {f"C{i}" for i in range(20)}
    p = 1 / 20
    assert all(abs(c / 20000 - p) <= 4 * math.sqrt(p * (1 - p) / 20000) for c in counts.values())


def test_micro_batch_is_exposed_as_a_sql_view(spark, sf001):
    from storeledger.common import new_run_dir, read_table
    from storeledger.streaming.ingest import IngestOptions, SaleEventIngest

    ingest = SaleEventIngest(spark, new_run_dir(spark, "view-test"), IngestOptions(archive=False))
    batch = read_table(spark, sf001, "sale_events").where("event_offset < 50")
    ingest.process_batch(batch, 0)
    assert spark.sql("SELECT count(*) AS n FROM sales_stream").first().n == 50


def test_pair_cooccurrence_pruned_path_matches_brute_force(spark):
    from collections import Counter
    from itertools import combinations

    from storeledger.operators.analytics import product_pair_cooccurrence

    rng = random.Random(7)
    popular = [f"A{i:02d}" for i in range(70)]
    rare = [f"Z{i:03d}" for i in range(300)]
    rows = []
    for b in range(400):
        basket = set(rng.sample(popular, 12)) | set(rng.sample(rare, 2))
        rows += [(f"S{b}", p, 1) for p in basket] + [(f"S{b}", None, 1)]
    items = spark.createDataFrame(rows, "sale_id string, product_id string, quantity int")
    got = [(r.product_a, r.product_b, r.pair_count) for r in product_pair_cooccurrence(items, top=50).collect()]
    baskets = {}
    for s, p, _ in rows:
        if p is not None:
            baskets.setdefault(s, set()).add(p)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    expected = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:50]
    assert sorted(got, key=lambda t: (-t[2], t[0], t[1])) == [(a, b, c) for (a, b), c in expected]
