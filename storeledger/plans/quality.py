"""Quality jobs over the landing tables: key, required-field, domain and reference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.common import LANDING_TABLES, read_table
from storeledger.operators import quality as Q
from storeledger.operators.customers import email_key
from storeledger.operators.pricing import basket_totals
from storeledger.plans.sales import merged_sales
from storeledger.sources.warehouse import Warehouse, store


def landing(spark: SparkSession, root: str, names=LANDING_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated primary keys in the landed tables."""
    return Q.primary_key_violations(landing(spark, root))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Missing required fields in the landed tables."""
    return Q.not_null_violations(landing(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values that do not fit their declared warehouse types."""
    return Q.domain_violations(landing(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """References with no parent row."""
    return Q.foreign_key_violations(landing(spark, root))


def data_quality_results(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The quality report, stored as the data quality results table."""
    return store(spark, Q.quality_report(landing(spark, root)), "data_quality_results", warehouse)


def orphan_sale_items(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines whose sale has no landed header."""
    return Q.orphan_sale_items(read_table(spark, root, "sale_items_raw"), read_table(spark, root, "sales_raw"))


def conform_products(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Check landed products against the declared types; rows that fit load, the rest are quarantined."""
    checked = Q.conform_products(read_table(spark, root, "products")).persist()
    wh = warehouse or Warehouse(spark)
    wh.write(checked.where("ok"), "products", mode="overwrite")
    checked.where(~F.col("ok")).write.mode("overwrite").parquet(wh.path("products_quarantine"))
    checked.unpersist()
    return checked.select("product_id", "ok", "failed")


def sale_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Merged sales whose stated amounts disagree with their lines, or that have none."""
    merged = merged_sales(spark, root)
    lines = basket_totals(read_table(spark, root, "sale_items_raw"))
    j = merged.join(lines, "sale_id", "left")
    no_lines = F.col("line_count").isNull()
    differs = {c: F.col(c).isNull() | (F.col(c) != F.col(f"line_{c}")) for c in ("subtotal", "tax", "total")}
    status = (
        F.when(no_lines, "no_lines")
        .when(differs["subtotal"], "subtotal_mismatch")
        .when(differs["tax"] | differs["total"], "total_mismatch")
    )
    money = T.DecimalType(14, 2)
    return j.select(
        "sale_id",
        status.alias("status"),
        F.col("subtotal").cast(money).alias("stated_subtotal"),
        F.col("line_subtotal").cast(money).alias("line_subtotal"),
        (F.col("subtotal") - F.col("line_subtotal")).cast(money).alias("subtotal_diff"),
    ).where(F.col("status").isNotNull())


def duplicate_customers_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that share an email once case and surrounding spaces are ignored."""
    c = read_table(spark, root, "customers")
    pairs = c.select(email_key("email").alias("email_key"), "customer_id").where("email_key IS NOT NULL").distinct()
    return (
        pairs.groupBy("email_key")
        .agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"), F.count(F.lit(1)).alias("id_count"))
        .where(F.col("id_count") >= 2)
    )
