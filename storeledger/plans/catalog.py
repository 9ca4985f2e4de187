"""Catalogue, staff and pricing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.common import read_table
from storeledger.operators import assignment as A
from storeledger.operators import dimensions as D
from storeledger.operators import pricing as PR


def price_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines priced from the catalogue list price and the line discount, rounding twice."""
    return PR.price_line_items(read_table(spark, root, "sale_items_raw"), read_table(spark, root, "products"))


def basket_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each sale's subtotal, tax at 8.25 percent rounded once, total and line count, from its lines."""
    b = PR.basket_totals(read_table(spark, root, "sale_items_raw"))
    return b.select(
        "sale_id",
        F.col("line_subtotal").alias("subtotal"),
        F.col("line_tax").alias("tax"),
        F.col("line_total").alias("total"),
        F.col("line_count").cast("bigint"),
    )


def product_codes(spark: SparkSession, root: str) -> DataFrame:
    """Product numbers and codes formatted from department and number."""
    return D.product_codes(read_table(spark, root, "products"))


def entity_codes(spark: SparkSession, root: str) -> DataFrame:
    """Store and register numbers of each landed sale row, formatted back as codes."""
    return D.entity_codes(read_table(spark, root, "sales_raw"))


def job_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's job level from the job title."""
    return D.job_levels(read_table(spark, root, "employees"))


def salary_band_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's salary band and whether the salary lies inside it."""
    return D.salary_band_lookup(read_table(spark, root, "employees"))


def eligible_staff(spark: SparkSession, root: str) -> DataFrame:
    """Staff who can be credited with sales."""
    return D.eligible_staff(read_table(spark, root, "employees")).select(
        "employee_id", F.col("dept_id").cast("int"), "job_title"
    )


def department_product_pools(spark: SparkSession, root: str) -> DataFrame:
    """Per-department product pools with a dense index and the pool size."""
    return D.department_product_pools(read_table(spark, root, "products"), read_table(spark, root, "departments"))


def management_chain(spark: SparkSession, root: str) -> DataFrame:
    """Depth, top manager and status of each employee's reporting chain."""
    return D.management_chain(read_table(spark, root, "employees"))


def assign_customers(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A reproducible uniformly chosen customer for each landed sale row lacking one."""
    return A.assign_customers(read_table(spark, root, "sales_raw"), read_table(spark, root, "customers"), seed)


def assign_staff(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """An eligible staff member for each sale, from its department when it has any."""
    return A.assign_staff(read_table(spark, root, "sales_raw"), read_table(spark, root, "employees"), seed)


def sample_basket_products(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """k distinct products per sale from its department's pool or the whole catalogue."""
    return A.sample_basket_products(
        read_table(spark, root, "sales_raw"),
        read_table(spark, root, "sale_items_raw"),
        read_table(spark, root, "products"),
        read_table(spark, root, "departments"),
        seed,
    )


def weighted_department_assignment(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A department per sale in proportion to fixed popularity weights."""
    return A.weighted_department_assignment(read_table(spark, root, "sales_raw"), seed)


def weighted_payment_assignment(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A payment method for each landed sale row lacking one, by fixed weights."""
    return A.weighted_payment_assignment(read_table(spark, root, "sales_raw"), seed)
