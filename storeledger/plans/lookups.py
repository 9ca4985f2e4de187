"""Answer questions about one customer, sale or product from the stored sales and lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.common import new_run_dir, read_table
from storeledger.plans.sales import merged_sales
from storeledger.sources.clustered import write_clustered

#: What can be asked for, and the column that has it.
LOOKUP_KEYS = {"customer": "customer_id", "sale": "sale_id", "product": "product_id"}

ANSWER = ("sale_id", "sale_date", "customer_id", "product_id", "quantity", "item_total")


class SalesLookup:
    """Merged sales and their lines under ``root``, laid out for lookups.

    Each line carries the date and the customer of its sale, so one filter finds all lines of a customer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.sales_path, self.lines_path = f"{root.rstrip('/')}/sales", f"{root.rstrip('/')}/sale_lines"

    def store(self, sales: DataFrame, lines: DataFrame, **layout: int) -> None:
        """Replace the stored tables by merged ``sales`` and all ``lines``, also those without a sale.

        A merged sale's ``items_count`` is null when it has no lines.
        """
        write_clustered(sales, self.sales_path, ["customer_id", "sale_id"], **layout)
        dated = lines.join(sales.select("sale_id", "sale_date", "customer_id"), "sale_id", "left")
        write_clustered(dated, self.lines_path, ["customer_id", "sale_id", "product_id"], **layout)

    def find(self, lookup: str, value: str) -> DataFrame:
        """The lines of one customer, sale or product, and a customer's sales without lines."""
        wanted = F.col(LOOKUP_KEYS[lookup]) == F.lit(value)
        found = self.spark.read.parquet(self.lines_path).where(wanted).select(*ANSWER)
        if lookup == "customer":
            bare = self.spark.read.parquet(self.sales_path).where(wanted & F.col("items_count").isNull())
            found = found.unionByName(bare.select("sale_id", "sale_date", "customer_id"), allowMissingColumns=True)
        return found.select(F.lit(lookup).alias("lookup"), F.lit(value).alias("requested"), *ANSWER)


def rarest_and_commonest(df: DataFrame, key: str) -> list[str]:
    """The least and the most frequent value of ``key``, on a tie the smallest; one if they are the same."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    ends = counts.agg(F.min(F.struct("n", key)).alias("least"), F.min(F.struct(-F.col("n"), F.col(key))).alias("most")).first()
    return [] if ends["least"] is None else list(dict.fromkeys((ends["least"][1], ends["most"][1])))


def warehouse_lookups(spark: SparkSession, root: str, requests: list[tuple[str, str]] | None = None) -> DataFrame:
    """Store merged sales and lines for lookups, then answer ``requests`` of (lookup, value).

    Without requests it looks up the rarest and the commonest customer, sale and product.
    """
    sales = merged_sales(spark, root)
    lines = read_table(spark, root, "sale_items_raw")
    stored = SalesLookup(spark, new_run_dir(spark, "lookups"))
    stored.store(sales, lines)
    if requests is None:
        counted = {"customer": spark.read.parquet(stored.sales_path), "sale": lines, "product": lines}
        requests = [(lookup, value) for lookup, df in counted.items() for value in rarest_and_commonest(df, LOOKUP_KEYS[lookup])]
    none = spark.read.parquet(stored.lines_path).limit(0)
    start = none.select(F.lit("").alias("lookup"), F.lit("").alias("requested"), *ANSWER)
    return reduce(DataFrame.unionByName, [stored.find(*request) for request in requests] or [start])
