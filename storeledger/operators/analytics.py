"""Sales analytics over merged sales and landed lines.

Aggregations run before joins wherever the grain allows, so a hot key (the
walk-in customer account, the carrier bag product) collapses map-side
before any shuffle or join sees it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.common import bounded_broadcast, cut_lineage
from storeledger.functions.money import ratio_half_up
from storeledger.operators.metrics import dated_lines
from storeledger.operators.ordering import exclusive_prefix_sum

WALK_IN_CUSTOMER = "CUST0000000000"

# Canonical payment methods and their share columns.
PAYMENT_METHODS = (
    ("Credit Card", "credit_card"),
    ("Debit Card", "debit_card"),
    ("Cash", "cash"),
    ("Mobile Payment", "mobile_payment"),
    ("Gift Card", "gift_card"),
)


def month_of(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def product_departments(products: DataFrame) -> DataFrame:
    """Smallest non-null dept_id per product id (null when the product has none)."""
    return products.groupBy("product_id").agg(F.min("dept_id").alias("dept_id"))


# -- customers -------------------------------------------------------------
def customer_purchase_summary(merged: DataFrame, customers: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and spend per customer, with quintile scores 1 to 5 (5 best)."""
    people = customers.select("customer_id").where(F.col("customer_id") != WALK_IN_CUSTOMER).distinct()
    per = merged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("total").alias("spend"), F.max("sale_date").alias("last_purchase")
    )
    s = people.join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("spend", F.lit(0)).cast(_dec(16, 2)).alias("spend"),
        "last_purchase",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase")).cast("int").alias("recency_days"),
    )
    # One row per customer, checkpointed so that neither the counts nor the result redo the merge.
    s = cut_lineage(s)
    buyers = s.where(F.col("purchases") > 0)
    measures = {"r_score": F.unix_date("last_purchase"), "f_score": F.col("purchases"), "m_score": F.col("spend")}
    bounds = quintile_bounds(buyers, {name: value.cast(_dec(20, 2)) for name, value in measures.items()}, buyers.count())

    def score(name: str) -> Column:
        value = measures[name].cast(_dec(20, 2))
        reached = reduce(Column.__add__, [(value >= F.lit(bound)).cast("int") for bound in bounds.get(name, [])], F.lit(1))
        return F.when((F.col("purchases") > 0) & value.isNotNull(), reached).cast("int").alias(name)

    return s.select("*", *[score(name) for name in measures])


def quintile_bounds(df: DataFrame, values: dict[str, Column], n: int) -> dict[str, list]:
    """For each named value where its upper four fifths begin: the smallest values that 1/5, 2/5, ... of ``n`` rows lie below."""
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(name).alias("name"), value.alias("value")) for name, value in values.items()])))
    counts = stacked.where("value IS NOT NULL").groupBy("name", "value").agg(F.count("*").alias("n"))
    ranked = exclusive_prefix_sum(counts, ["name"], ["value"], "n", "below")
    begins = [F.min(F.when(5 * F.col("below") >= fifth * n, F.col("value"))) for fifth in range(1, 5)]
    rows = ranked.groupBy("name").agg(F.array(*begins).alias("begins")).collect()  # a row for each name
    return {r["name"]: [v for v in r["begins"] if v is not None] for r in rows}


def customer_cohort_retention(merged: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month."""
    months = (
        merged.where(F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull() & (F.col("customer_id") != WALK_IN_CUSTOMER))
        .select("customer_id", month_of("sale_date").alias("month"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    span = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    active = months.join(first, "customer_id").groupBy("cohort_month", span.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    out = active.withColumn("cohort_size", size)
    return out.select(
        "cohort_month",
        F.col("months_since").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        ratio_half_up("active_customers", "cohort_size", 4, 5, 0, 0).alias("retention"),
    )


def sales_by_customer_segment(merged: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly transactions, sales and customers per customer segment ('Unknown' when none)."""
    seg = customers.groupBy("customer_id").agg(F.min(F.btrim("segment")).alias("segment"))
    per = (
        merged.where(F.col("sale_date").isNotNull())
        .groupBy("customer_id", month_of("sale_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"))
    )
    j = per.join(seg, "customer_id", "left").withColumn(
        "segment", F.when(F.col("customer_id").isNull(), "Unknown").otherwise(F.coalesce("segment", F.lit("Unknown")))
    )
    return j.groupBy("segment", "month").agg(
        F.sum("n").cast("bigint").alias("transaction_count"),
        F.sum("s").cast(_dec(16, 2)).alias("total_sales"),
        F.count("customer_id").cast("bigint").alias("customers"),
    )


# -- sales shapes ----------------------------------------------------------
def store_daily_sales(merged: DataFrame) -> DataFrame:
    d = merged.where(F.col("sale_date").isNotNull()).groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"), F.countDistinct("customer_id").alias("u")
    )
    return d.select(
        "store_id",
        "sale_date",
        F.col("n").cast("bigint").alias("transaction_count"),
        F.col("s").cast(_dec(16, 2)).alias("total_sales"),
        ratio_half_up("s", "n", 2, 10).alias("avg_ticket"),
        F.col("u").cast("bigint").alias("unique_customers"),
    )


def monthly_department_sales(merged: DataFrame) -> DataFrame:
    m = (
        merged.where(F.col("sale_date").isNotNull() & F.col("dept_id").isNotNull())
        .groupBy("dept_id", month_of("sale_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").cast(_dec(14, 2)).alias("total_sales"))
    )
    prev = m.select("dept_id", F.add_months("month", 1).alias("month"), F.col("total_sales").alias("prev_total_sales"))
    j = m.join(prev, ["dept_id", "month"], "left")
    change = ratio_half_up(F.col("total_sales") - F.col("prev_total_sales"), F.col("prev_total_sales"), 2, 10, 2, 2, times=100)
    return j.select(
        F.col("dept_id").cast("int"),
        "month",
        F.col("n").cast("bigint").alias("transaction_count"),
        "total_sales",
        "prev_total_sales",
        change.alias("change_pct"),
    )


def sales_rollup(merged: DataFrame) -> DataFrame:
    """Sales rolled up month > department > store, with subtotals and a grand total."""
    r = (
        merged.where(F.col("sale_date").isNotNull())
        .withColumn("month", month_of("sale_date"))
        .rollup("month", "dept_id", "store_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"), F.grouping_id().alias("g"))
    )
    level = (
        F.when(F.col("g") == 0, "dept_store_month")
        .when(F.col("g") == 1, "dept_month")
        .when(F.col("g") == 3, "month")
        .otherwise("all")
    )
    return r.select(
        level.alias("level"),
        F.col("dept_id").cast("int"),
        "store_id",
        "month",
        F.col("n").cast("bigint").alias("transaction_count"),
        F.col("s").cast(_dec(16, 2)).alias("total_sales"),
    )


def payment_method_mix(merged: DataFrame) -> DataFrame:
    """Per store and month, each payment method's share of transactions, one column per method."""
    norm = F.lower(F.btrim(F.col("payment_method")))
    method = F.lit("other")
    for canonical, col in reversed(PAYMENT_METHODS):
        method = F.when(norm == canonical.lower(), col).otherwise(method)
    g = (
        merged.where(F.col("sale_date").isNotNull())
        .select("store_id", month_of("sale_date").alias("month"), method.alias("m"))
        .groupBy("store_id", "month")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count(F.when(F.col("m") == c, 1)).alias(f"_{c}") for _, c in PAYMENT_METHODS],
            F.count(F.when(F.col("m") == "other", 1)).alias("_other"),
        )
    )
    cols = [c for _, c in PAYMENT_METHODS] + ["other"]
    return g.select("store_id", "month", *[ratio_half_up(f"_{c}", "_n", 4, 5, 0, 0).alias(c) for c in cols])


def hourly_sales_profile(merged: DataFrame) -> DataFrame:
    """Sales by ISO weekday (1 = Monday) and hour of day."""
    g = (
        merged.where(F.col("sale_date").isNotNull() & F.col("sale_time").isNotNull())
        .groupBy((F.weekday("sale_date") + 1).alias("weekday"), F.substring("sale_time", 1, 2).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"))
    )
    return g.select(
        F.col("weekday").cast("int"),
        F.col("hour").cast("int"),
        F.col("n").cast("bigint").alias("transaction_count"),
        F.col("s").cast(_dec(16, 2)).alias("total_sales"),
        ratio_half_up("s", "n", 2, 10).alias("avg_total"),
    )


def department_revenue_vs_plan(merged: DataFrame, departments: DataFrame) -> DataFrame:
    """Yearly sales of every department against its stated annual revenue."""
    # One row per department and year, kept so the years need no second pass over sales.
    actual = cut_lineage(
        merged.where(F.col("sale_date").isNotNull())
        .groupBy("dept_id", F.year("sale_date").alias("year"))
        .agg(F.sum("total").alias("actual"), F.count(F.lit(1)).alias("_n"))
    )
    # One value per calendar year.
    years = [r["year"] for r in actual.select("year").distinct().collect()]
    actual = actual.drop("_n")
    grid = departments.select("dept_id", "annual_revenue").dropDuplicates(["dept_id"]).withColumn(
        "year", F.explode(F.array(*[F.lit(int(y)) for y in sorted(years)]) if years else F.array().cast("array<int>"))
    )
    j = grid.join(actual, ["dept_id", "year"], "left")
    return j.select(
        F.col("dept_id").cast("int"),
        F.col("year").cast("int"),
        F.coalesce("actual", F.lit(0)).cast(_dec(16, 2)).alias("actual"),
        F.col("annual_revenue").cast(_dec(12, 2)).alias("plan"),
        ratio_half_up(F.coalesce("actual", F.lit(0)), "annual_revenue", 4, 10, 2, 2).alias("attainment"),
    )


def employee_sales_ranking(merged: DataFrame, employees: DataFrame) -> DataFrame:
    """Employees ranked by monthly sales within their department (ties share a rank)."""
    per = (
        merged.where(F.col("sale_date").isNotNull() & F.col("employee_id").isNotNull())
        .groupBy("employee_id", month_of("sale_date").alias("month"))
        .agg(F.sum("total").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    dept = employees.select("employee_id", "dept_id").where(F.col("dept_id").isNotNull()).dropDuplicates(["employee_id"])
    j = per.join(dept, "employee_id", "inner")
    w = Window.partitionBy("dept_id", "month").orderBy(F.col("s").desc())
    return j.select(
        F.col("dept_id").cast("int"),
        "month",
        "employee_id",
        F.col("s").cast(_dec(16, 2)).alias("total_sales"),
        F.col("n").cast("bigint").alias("transactions"),
        F.rank().over(w).cast("int").alias("sales_rank"),
    )


# -- products --------------------------------------------------------------
def top_products_per_department(items: DataFrame, merged: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue per department and month."""
    lines = dated_lines(items.where(F.col("product_id").isNotNull()), merged)
    per = lines.groupBy("product_id", month_of("sale_date").alias("month")).agg(
        F.sum("item_total").alias("revenue"), F.sum(F.col("quantity").cast("long")).alias("units")
    )
    j = per.join(product_departments(products), "product_id", "inner")
    w = Window.partitionBy("dept_id", "month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        j.withColumn("product_rank", F.row_number().over(w))
        .where(F.col("product_rank") <= top)
        .select(
            F.col("dept_id").cast("int"),
            "month",
            F.col("product_rank").cast("int"),
            "product_id",
            F.col("revenue").cast(_dec(16, 2)),
            F.col("units").cast("bigint"),
        )
    )


def discount_impact_by_department(items: DataFrame, merged: DataFrame, products: DataFrame) -> DataFrame:
    lines = dated_lines(items, merged)
    disc = F.coalesce(F.col("discount_percent") > 0, F.lit(False))
    per = lines.groupBy("product_id", month_of("sale_date").alias("month"), disc.alias("discounted")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("quantity").cast("long")).alias("q"),
        F.sum("item_total").alias("r"),
        F.sum("unit_price").alias("ps"),
        F.count("unit_price").alias("pn"),
    )
    j = per.join(product_departments(products), "product_id", "left")
    g = j.groupBy("dept_id", "month", "discounted").agg(
        F.sum("n").alias("n"), F.sum("q").alias("q"), F.sum("r").alias("r"), F.sum("ps").alias("ps"), F.sum("pn").alias("pn")
    )
    return g.select(
        F.col("dept_id").cast("int"),
        "month",
        "discounted",
        F.col("n").cast("bigint").alias("line_count"),
        F.col("q").cast("bigint").alias("units"),
        F.col("r").cast(_dec(16, 2)).alias("revenue"),
        ratio_half_up("ps", "pn", 2, 10).alias("avg_unit_price"),
    )


def product_gross_margin(items: DataFrame, products: DataFrame) -> DataFrame:
    per = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.sum("item_total").alias("revenue")
    )
    cost = products.groupBy("product_id").agg(F.min("cost").alias("cost"))
    j = per.join(cost, "product_id", "left")
    cogs = (F.col("units") * F.col("cost")).cast(_dec(20, 2))
    margin = (F.col("revenue") - cogs).cast(_dec(20, 2))
    return j.select(
        "product_id",
        F.col("units").cast("bigint"),
        F.col("revenue").cast(_dec(16, 2)),
        cogs.alias("cogs"),
        margin.alias("margin"),
    ).withColumn(
        "margin_pct",
        F.when(F.col("margin").isNotNull(), ratio_half_up("margin", "revenue", 2, 10, 2, 2, times=100)),
    )


def supplier_sales_share(items: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    per = items.groupBy("product_id").agg(F.sum("item_total").alias("r"))
    sup = products.groupBy("product_id").agg(F.min("supplier_id").alias("supplier_id"))
    by_sup = per.join(sup, "product_id", "left").groupBy("supplier_id").agg(F.sum("r").alias("revenue"))
    names = bounded_broadcast(suppliers.select("supplier_id", "name").dropDuplicates(["supplier_id"]))
    total = F.sum("revenue").over(Window.partitionBy(F.lit(0)))
    return by_sup.join(names, "supplier_id", "left").select(
        "supplier_id",
        "name",
        F.col("revenue").cast(_dec(16, 2)).alias("revenue"),
        ratio_half_up(F.col("revenue"), total, 4, 5, 2, 2).alias("share"),
    )


def unsold_products(products: DataFrame, sold_ids: DataFrame) -> DataFrame:
    """Products active on some row whose id never appears among ``sold_ids`` (column product_id)."""
    p = products.groupBy("product_id").agg(
        F.max(F.coalesce(F.col("is_active"), F.lit(True)).cast("int")).alias("_active"),
        F.min("dept_id").alias("dept_id"),
        F.min("date_added").alias("date_added"),
    )
    sold = sold_ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return (
        p.where((F.col("_active") == 1) & F.col("product_id").isNotNull())
        .join(sold, "product_id", "left_anti")
        .select("product_id", F.col("dept_id").cast("int"), "date_added")
    )


def product_pair_cooccurrence(items: DataFrame, top: int = 1000, seed_items: int = 64) -> DataFrame:
    """The ``top`` product pairs by number of shared baskets, with support and lift.

    Pairs are only formed among candidate products: a first pass counts
    pairs among the ``seed_items`` most frequent products, whose ``top``-th
    count is a lower bound L on the answer's smallest count; a pair can only
    reach L if both products are in at least L baskets, so only those
    products are paired in the full pass.
    """
    baskets = items.where(F.col("product_id").isNotNull()).select("sale_id", "product_id").distinct().persist()
    n_baskets = items.select("sale_id").distinct().count()
    item_counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).persist()

    def pairs_among(candidates: DataFrame) -> DataFrame:
        b = baskets.join(candidates.select("product_id"), "product_id", "left_semi")
        a = b.select("sale_id", F.col("product_id").alias("product_a"))
        c = b.select("sale_id", F.col("product_id").alias("product_b"))
        return a.join(c, "sale_id").where(F.col("product_a") < F.col("product_b")).groupBy("product_a", "product_b").agg(
            F.count(F.lit(1)).alias("pair_count")
        )

    seeds = item_counts.orderBy(F.col("c").desc(), F.col("product_id")).limit(seed_items)
    seed_pairs = pairs_among(seeds).orderBy(F.col("pair_count").desc()).limit(top).agg(
        F.count(F.lit(1)).alias("k"), F.min("pair_count").alias("m")
    ).first()
    bound = int(seed_pairs["m"]) if seed_pairs["k"] >= top else 1
    pairs = pairs_among(item_counts.where(F.col("c") >= bound))
    ranked = pairs.orderBy(F.col("pair_count").desc(), "product_a", "product_b").limit(top)
    ca = item_counts.select(F.col("product_id").alias("product_a"), F.col("c").alias("ca"))
    cb = item_counts.select(F.col("product_id").alias("product_b"), F.col("c").alias("cb"))
    out = ranked.join(ca, "product_a").join(cb, "product_b").select(
        "product_a",
        "product_b",
        F.col("pair_count").cast("bigint"),
        (F.col("pair_count") / F.lit(float(n_baskets))).alias("support"),
        (F.col("pair_count") * F.lit(float(n_baskets)) / (F.col("ca").cast("double") * F.col("cb"))).alias("lift"),
    )
    found = cut_lineage(out)  # ``top`` rows
    baskets.unpersist()
    item_counts.unpersist()
    return found


# -- approximate -----------------------------------------------------------
def approx_daily_unique_customers(merged: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct customers per day from mergeable HLL sketches (exact for small days)."""
    return (
        merged.where(F.col("sale_date").isNotNull())
        .groupBy(F.col("sale_date").alias("day_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("bigint").alias("approx_customers"))
    )


def approx_top_products(items: DataFrame, k: int = 100, tracked: int = 10000, min_share: float = 0.0075) -> DataFrame:
    """Heavy-hitter products by line count from a frequent-items sketch.

    Returns products whose estimated share of lines is at least ``min_share``
    (between the 0.5 and 1 percent bounds), up to ``k`` of them.
    """
    lines = items.where(F.col("product_id").isNotNull())
    top = F.call_function("approx_top_k", F.col("product_id"), F.lit(k), F.lit(tracked))
    s = lines.agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    e = s.select(F.explode("top").alias("t"), "n").select(
        F.col("t.item").alias("product_id"), F.col("t.count").cast("bigint").alias("approx_lines"), "n"
    )
    return e.where(F.col("approx_lines") >= F.col("n") * F.lit(min_share)).select("product_id", "approx_lines")


def approx_basket_total_quantiles(merged: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("total", [0.25, 0.5, 0.75, 0.95], accuracy)
    g = merged.where(F.col("dept_id").isNotNull() & F.col("total").isNotNull()).groupBy("dept_id").agg(q.alias("q"))
    return g.select(
        F.col("dept_id").cast("int"), *[F.col("q")[i].cast(_dec(10, 2)).alias(n) for i, n in enumerate(("p25", "p50", "p75", "p95"))]
    )


# -- forecasting -----------------------------------------------------------
def daily_sales_forecast(merged: DataFrame, horizon: int = 28, half_life_weeks: float = 8.0) -> DataFrame:
    """Each department's daily sales for the ``horizon`` days after the last sale date.

    The forecast for a day is the weighted mean of the same weekday's sales over
    the whole history, in which days without sales count as zero and a day's
    weight halves with every ``half_life_weeks`` weeks of age.  Per-department daily series are small (one row
    per calendar day), so the whole computation is a few windows over them.
    """
    sales = merged.where(F.col("sale_date").isNotNull() & F.col("dept_id").isNotNull())
    daily = cut_lineage(sales.groupBy("dept_id", "sale_date").agg(F.sum("total").alias("s")))
    first, last = daily.agg(F.min("sale_date"), F.max("sale_date")).first()
    if last is None:
        return merged.sparkSession.createDataFrame(
            [], "dept_id int, forecast_date date, horizon_day int, forecast_sales decimal(16,2), history_days int"
        )
    depts = daily.select("dept_id").distinct()
    window_days = depts.withColumn("sale_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    hist = window_days.join(daily, ["dept_id", "sale_date"], "left").withColumn("s", F.coalesce("s", F.lit(0)))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last), F.col("sale_date")) / F.lit(7.0 * half_life_weeks))
    profile = hist.groupBy("dept_id", F.weekday("sale_date").alias("wd")).agg(
        (F.sum(F.col("s").cast("double") * weight) / F.sum(weight)).alias("avg_s"), F.count(F.lit(1)).alias("history_days")
    )
    future = depts.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "forecast_date", F.date_add(F.lit(last), F.col("h"))
    )
    return future.join(profile, (future.dept_id == profile.dept_id) & (F.weekday(future.forecast_date) == profile.wd)).select(
        future.dept_id.cast("int").alias("dept_id"),
        "forecast_date",
        F.col("h").cast("int").alias("horizon_day"),
        F.round("avg_s", 2).cast(_dec(16, 2)).alias("forecast_sales"),
        F.col("history_days").cast("int"),
    )
