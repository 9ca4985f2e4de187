"""Reproducible assignment of customers, staff, basket products, departments and payment methods.

Every choice is a hash of the row's key, so results do not depend on
partitioning.  Choosing among n candidates is an equi-join on a dense
candidate index, never a join of each row to all candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.hashing import key_hash, uniform_index, uniform_unit, weighted_choice
from storeledger.operators.dimensions import department_product_pools, eligible_staff
from storeledger.operators.ordering import dense_positions

# Department popularity weights (percent) for departments 1001 to 1012.
DEPARTMENT_WEIGHTS = (
    (1001, 15),
    (1002, 18),
    (1003, 8),
    (1004, 25),
    (1005, 10),
    (1006, 5),
    (1007, 7),
    (1008, 3),
    (1009, 4),
    (1010, 2),
    (1011, 2),
    (1012, 1),
)

# Payment method weights.
PAYMENT_WEIGHTS = (
    ("Credit Card", 0.40),
    ("Debit Card", 0.30),
    ("Cash", 0.20),
    ("Mobile Payment", 0.08),
    ("Gift Card", 0.02),
)

MAX_BASKET = 10
GLOBAL_POOL = "*"
BROADCAST_POOLS = 100_000  # largest pool-size table (one row per pool) joined by broadcast


def _ordinals(rows: DataFrame) -> DataFrame:
    """1-based position of each row among the rows of its sale, ordered by the row's content."""
    w = Window.partitionBy("sale_id").orderBy(*[F.col(c) for c in rows.columns if c != "sale_id"])
    return rows.withColumn("ordinal", F.row_number().over(w).cast("int"))


def _rows_lacking(sales: DataFrame, column: str) -> DataFrame:
    return _ordinals(sales.where(F.col(column).isNull())).select("sale_id", "ordinal")


def assign_customers(sales: DataFrame, customers: DataFrame, seed: int = 42) -> DataFrame:
    """One uniformly chosen existing customer for each sale row without one."""
    pool = dense_positions(customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct(), [], "customer_id", "idx", "n")
    n = pool.select("n").limit(1).first()
    size = int(n["n"]) if n else 0
    rows = _rows_lacking(sales, "customer_id")
    picked = rows.withColumn("idx", uniform_index(F.lit(size), "customer", seed, "sale_id", "ordinal"))
    return picked.join(pool.select("idx", "customer_id"), "idx", "left").select("sale_id", "ordinal", "customer_id")


def sale_departments(sales: DataFrame) -> DataFrame:
    """One row per distinct sale_id with its smallest non-null dept_id."""
    return sales.groupBy("sale_id").agg(F.min("dept_id").cast("int").alias("dept_id"))


def _pools_with_global(members: DataFrame, group: str, item: str) -> tuple[DataFrame, DataFrame]:
    """Index members per group and across all groups; returns (pool rows, pool sizes) keyed by pool."""
    per = dense_positions(members, [group], item, "idx", "size").select(
        F.col(group).cast("string").alias("pool"), item, "idx", "size"
    )
    everyone = dense_positions(members.select(item).distinct(), [], item, "idx", "size").select(
        F.lit(GLOBAL_POOL).alias("pool"), item, "idx", "size"
    )
    rows = per.unionByName(everyone)
    sizes = rows.groupBy("pool").agg(F.max("size").alias("size"))
    return rows, sizes


def _choose_pool(df: DataFrame, sizes: DataFrame, group: str) -> DataFrame:
    """The row's own group pool when it has members, else the global pool; adds pool and size."""
    own = sizes.select(F.col("pool").alias("_own"), F.col("size").alias("_own_size"))
    glob = sizes.where(F.col("pool") == GLOBAL_POOL).select(F.col("size").alias("_all_size"))
    g_size = glob.first()
    all_size = int(g_size["_all_size"]) if g_size else 0
    if own.count() <= BROADCAST_POOLS:
        own = F.broadcast(own)
    j = df.join(own, F.col(group).cast("string") == F.col("_own"), "left")
    use_own = F.coalesce(F.col("_own_size"), F.lit(0)) > 0
    return j.select(
        *df.columns,
        F.when(use_own, F.col("_own")).otherwise(F.lit(GLOBAL_POOL)).alias("pool"),
        F.when(use_own, F.col("_own_size")).otherwise(F.lit(all_size)).cast("long").alias("size"),
    )


def assign_staff(sales: DataFrame, employees: DataFrame, seed: int = 42) -> DataFrame:
    """An eligible employee of the sale's department, or of any department when it has none."""
    staff = eligible_staff(employees).select("dept_id", "employee_id").distinct()
    pool_rows, sizes = _pools_with_global(staff, "dept_id", "employee_id")
    s = _choose_pool(sale_departments(sales), sizes, "dept_id")
    s = s.withColumn("idx", uniform_index("size", "staff", seed, "sale_id"))
    return s.join(pool_rows.select("pool", "idx", "employee_id"), ["pool", "idx"], "left").select("sale_id", "dept_id", "employee_id")


def distinct_sample(k: Column, m: Column, salt: str, seed: int, key: Column) -> Column:
    """k distinct indices from [0, m) by Floyd's algorithm, hashed per key (k ≤ m)."""

    def pick(j: Column) -> Column:
        return F.pmod(key_hash(salt, seed, key, j), j + 1)

    steps = F.sequence((m - k).cast("long"), (m - 1).cast("long"))
    start = F.array().cast("array<bigint>")
    return F.aggregate(
        steps,
        start,
        lambda acc, j: F.when(F.array_contains(acc, pick(j)), F.array_append(acc, j)).otherwise(F.array_append(acc, pick(j))),
    )


def sample_basket_products(
    sales: DataFrame, items: DataFrame, products: DataFrame, departments: DataFrame, seed: int = 42
) -> DataFrame:
    """k distinct products per sale from its department's pool, else from all pools.

    k is the sale's number of landed lines, clamped to 1..min(10, pool size).
    """
    pools = department_product_pools(products, departments).select("dept_id", "product_id")
    pool_rows, sizes = _pools_with_global(pools, "dept_id", "product_id")
    k = items.groupBy("sale_id").agg(F.count(F.lit(1)).alias("k"))
    s = sale_departments(sales).join(k, "sale_id", "left").withColumn("k", F.coalesce("k", F.lit(0)))
    s = _choose_pool(s, sizes, "dept_id").where(F.col("size") > 0)
    kk = F.least(F.greatest(F.col("k"), F.lit(1)), F.least(F.lit(MAX_BASKET), F.col("size")))
    picks = s.select("sale_id", "pool", F.explode(distinct_sample(kk, F.col("size"), "basket", seed, F.col("sale_id"))).alias("idx"))
    return picks.join(pool_rows.select("pool", "idx", "product_id"), ["pool", "idx"]).select("sale_id", "product_id")


def weighted_department_assignment(sales: DataFrame, seed: int = 42) -> DataFrame:
    """A department per distinct sale, in proportion to the popularity weights."""
    ids = sales.select("sale_id").distinct()
    u = uniform_unit("department", seed, "sale_id")
    return ids.select("sale_id", weighted_choice(u, list(DEPARTMENT_WEIGHTS)).cast("int").alias("dept_id"))


def weighted_payment_assignment(sales: DataFrame, seed: int = 42) -> DataFrame:
    """A payment method for each sale row without one, in proportion to the method weights."""
    rows = _rows_lacking(sales, "payment_method")
    u = uniform_unit("payment", seed, "sale_id", "ordinal")
    return rows.select("sale_id", "ordinal", weighted_choice(u, list(PAYMENT_WEIGHTS)).alias("payment_method"))
