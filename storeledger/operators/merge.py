"""Reconciling landed sales: duplicate statistics, fragment merge and item counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions.times import normalize_time_text

# Columns of a merged sale taken as the most frequent value among its fragments.
MODE_COLUMNS = ("customer_id", "employee_id", "dept_id", "payment_method", "store_id", "register_id")
MONEY_COLUMNS = ("subtotal", "tax", "total")
MONEY = T.DecimalType(10, 2)

MERGED_SALE_COLUMNS = (
    "sale_id",
    "customer_id",
    "employee_id",
    "sale_date",
    "sale_time",
    "dept_id",
    "subtotal",
    "tax",
    "total",
    "payment_method",
    "store_id",
    "register_id",
    "items_count",
)


def items_per_sale(items: DataFrame) -> DataFrame:
    """Item rows per sale (not quantities), plus the units on them.

    Every row counts, exact repeats and null products included.
    """
    return items.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
    )


def duplicate_key_stats(sales: DataFrame, key: str = "sale_id") -> DataFrame:
    """Row count against exact distinct-key count; a null key counts as one value."""
    per_key = sales.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.count(F.when(F.col("n") > 1, True)).cast("long").alias("keys_repeated"),
    )
    return stats.select(
        "total_rows",
        "distinct_keys",
        (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_rows"),
        "keys_repeated",
        (F.col("total_rows") > F.col("distinct_keys")).alias("has_duplicates"),
    )


def most_frequent_per_key(df: DataFrame, key: str | list[str], columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Most common non-null value of each column within each key.

    A tie goes to the smallest value; a column that is null on every row of a
    key gives null.  ``mode`` pre-aggregates value counts on the map side, so
    a hot key sends one small buffer per task rather than its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.mode(c, True).alias(c) for c in columns])


def merge_sales(
    sales: DataFrame, items: DataFrame | None = None, drop_exact_resends: bool = False, money: T.DecimalType = MONEY
) -> DataFrame:
    """One row per sale_id from landed sale fragments.

    Categorical columns take the most frequent non-null value (ties to the
    smallest); the date and the earliest valid time are taken separately, so
    they may come from different fragments; money is summed.  Every row counts,
    exact resends included, unless ``drop_exact_resends`` is set.  When
    ``items`` is given, ``items_count`` is the number of its rows per sale
    (null when none) and replaces any landed value.  Sums have the type ``money``.
    """
    if drop_exact_resends:
        sales = sales.dropDuplicates()
    merged = sales.groupBy("sale_id").agg(
        *[F.mode(c, True).alias(c) for c in MODE_COLUMNS],
        F.min("sale_date").alias("sale_date"),
        F.min(normalize_time_text("sale_time")).alias("sale_time"),
        *[F.sum(c).alias(c) for c in MONEY_COLUMNS],
        *([] if items is not None else [F.max("items_count").alias("items_count")]),
    )
    if items is not None:
        counts = items.groupBy("sale_id").agg(F.count(F.lit(1)).cast("int").alias("items_count"))
        merged = attach_items_count(merged, counts)
    return merged.select(
        "sale_id",
        "customer_id",
        "employee_id",
        "sale_date",
        "sale_time",
        F.col("dept_id").cast("int").alias("dept_id"),
        *[F.col(c).cast(money).alias(c) for c in MONEY_COLUMNS],
        "payment_method",
        "store_id",
        "register_id",
        F.col("items_count").cast("int").alias("items_count"),
    )


def attach_items_count(sales: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join of sales to per-sale item counts; a sale without items gets null, not 0."""
    return sales.join(counts.select("sale_id", "items_count"), "sale_id", "left")
