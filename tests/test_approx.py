"""Approximate reports within their stated error bounds, and the forecast's shape."""

import math

from pyspark.sql import functions as F

from storeledger.common import read_table
from storeledger.plans import analytics
from storeledger.plans.sales import merged_sales


def test_daily_unique_customers_within_five_percent_and_exact_when_small(spark, sf01):
    approx = {r.day_date: r.approx_customers for r in analytics.approx_daily_unique_customers(spark, sf01).collect()}
    exact = {
        r.sale_date: r.n
        for r in merged_sales(spark, sf01).where(F.col("sale_date").isNotNull()).groupBy("sale_date")
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for d, n in exact.items():
        if n < 100:
            assert approx[d] == n
        else:
            assert abs(approx[d] - n) <= 0.05 * n


def test_heavy_hitters_meet_the_share_rules(spark, sf01):
    lines = read_table(spark, sf01, "sale_items_raw").where(F.col("product_id").isNotNull())
    total = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_lines for r in analytics.approx_top_products(spark, sf01).collect()}
    assert len(got) <= 100
    for p, c in exact.items():
        if c >= 0.01 * total:
            assert p in got
        if c < 0.005 * total:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * total


def test_quantiles_are_values_with_ranks_near_the_exact_rank(spark, sf01):
    m = merged_sales(spark, sf01).where(F.col("dept_id").isNotNull() & F.col("total").isNotNull())
    totals = {}
    for r in m.select("dept_id", "total").collect():
        totals.setdefault(r.dept_id, []).append(r.total)
    got = {r.dept_id: r for r in analytics.approx_basket_total_quantiles(spark, sf01).collect()}
    assert set(got) == set(totals)
    for dept, vals in totals.items():
        vals.sort()
        n = len(vals)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = got[dept][name]
            assert v in vals
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_forecast_covers_every_department_for_28_days(spark, sf001):
    f = analytics.daily_sales_forecast(spark, sf001)
    depts = merged_sales(spark, sf001).where(F.col("dept_id").isNotNull() & F.col("sale_date").isNotNull()).select("dept_id").distinct().count()
    assert f.count() == depts * 28
    assert f.where(F.col("forecast_sales") < 0).count() == 0
    assert f.groupBy("dept_id").agg(F.countDistinct("forecast_date").alias("n")).where("n != 28").count() == 0
    assert not math.isnan(f.agg(F.sum(F.col("forecast_sales").cast("double"))).first()[0])
