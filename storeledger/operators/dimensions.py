"""Dimension rules: staff eligibility, product pools, codes, job levels, salary bands, reporting chains."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.common import bounded_broadcast, cut_lineage
from storeledger.functions.codes import code_number, job_level, prefixed_code, product_code
from storeledger.operators.ordering import dense_positions

# Salary band of each job level (minimum, maximum), in currency units.
SALARY_BANDS = (
    ("entry", 30000, 40000),
    ("associate", 38000, 50000),
    ("specialist", 45000, 60000),
    ("lead", 55000, 70000),
    ("manager", 65000, 95000),
    ("director", 90000, 130000),
    ("executive", 120000, 200000),
)


def eligible_staff(employees: DataFrame) -> DataFrame:
    """Non-managers (a null flag excludes) with a department and no termination date."""
    return employees.where(
        (F.col("is_manager") == F.lit(False)) & F.col("dept_id").isNotNull() & F.col("termination_date").isNull()
    )


def department_product_pools(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct (dept_id, product_id) of known departments with a 0-based pool index and the pool size."""
    known = bounded_broadcast(departments.select("dept_id").distinct())
    pairs = products.select("dept_id", "product_id").where(F.col("product_id").isNotNull()).join(
        known, "dept_id", "left_semi"
    ).distinct()
    return dense_positions(pairs, ["dept_id"], "product_id", "pool_index", "pool_size")


def product_codes(products: DataFrame) -> DataFrame:
    """Product number from the id and the code formatted from department and number."""
    number = F.regexp_extract("product_id", r"-([0-9]+)$", 1)
    num = F.when(F.length(number) > 0, number.try_cast("long"))
    return products.select(
        "product_id", F.col("dept_id").cast("int").alias("dept_id"), num.alias("product_number")
    ).withColumn("code", product_code("dept_id", "product_number"))


def entity_codes(sales: DataFrame) -> DataFrame:
    """Store and register numbers parsed from their ids and formatted back as codes."""
    return sales.select(
        "sale_id",
        code_number("store_id", "STORE").alias("store_number"),
        code_number("register_id", "REG").alias("register_number"),
    ).select(
        "*",
        prefixed_code("STORE", "store_number").alias("store_code"),
        prefixed_code("REG", "register_number").alias("register_code"),
    )


def job_levels(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", "job_title", job_level("job_title").alias("job_level"))


def salary_bands(spark: SparkSession) -> DataFrame:
    money = T.DecimalType(10, 2)
    rows = [(lvl, lo, hi) for lvl, lo, hi in SALARY_BANDS]
    return spark.createDataFrame(rows, "job_level string, band_min int, band_max int").select(
        "job_level", F.col("band_min").cast(money), F.col("band_max").cast(money)
    )


def salary_band_lookup(employees: DataFrame) -> DataFrame:
    """Each employee's job level, its salary band (a fixed seven-row table) and whether the salary lies in it."""
    bands = F.broadcast(salary_bands(employees.sparkSession))
    lv = employees.select("employee_id", job_level("job_title").alias("job_level"), F.col("salary").cast(T.DecimalType(10, 2)))
    out = lv.join(bands, "job_level", "left")
    in_band = (F.col("band_min") <= F.col("salary")) & (F.col("salary") <= F.col("band_max"))
    return out.select("employee_id", "job_level", "salary", "band_min", "band_max", in_band.alias("in_band"))


def management_chain(employees: DataFrame) -> DataFrame:
    """Walk reports_to chains by pointer doubling.

    Each round, every unfinished employee jumps to its pointer's pointer and
    adds its step count, so chains of length d finish in about log2(d)
    rounds; after log2(n)+1 rounds any unfinished chain revisits an
    employee.  Each round's state is checkpointed to cut lineage.
    """
    emp = employees.select("employee_id", "reports_to").dropDuplicates(["employee_id"])
    ids = emp.select(F.col("employee_id").alias("reports_to"), F.lit(True).alias("_known"))
    start = emp.join(ids, "reports_to", "left").select(
        "employee_id",
        F.when(F.col("_known"), F.col("reports_to")).otherwise(F.col("employee_id")).alias("ptr"),
        F.when(F.col("_known"), 1).otherwise(0).cast("long").alias("steps"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("open"),
        F.when(F.col("reports_to").isNull(), "ok").when(~F.coalesce(F.col("_known"), F.lit(False)), "broken").alias("end"),
    )
    state = cut_lineage(start)
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2))) + 1)
    for _ in range(rounds):
        if state.where("open").limit(1).count() == 0:
            break
        nxt = state.select(
            F.col("employee_id").alias("ptr"),
            F.col("ptr").alias("n_ptr"),
            F.col("steps").alias("n_steps"),
            F.col("open").alias("n_open"),
            F.col("end").alias("n_end"),
        )
        moved = state.where("open").join(nxt, "ptr", "left").select(
            "employee_id",
            F.col("n_ptr").alias("ptr"),
            (F.col("steps") + F.col("n_steps")).alias("steps"),
            F.col("n_open").alias("open"),
            F.col("n_end").alias("end"),
        )
        state = cut_lineage(state.where(~F.col("open")).unionByName(moved))
    loop = F.col("open")
    return state.select(
        "employee_id",
        F.when(~loop, F.col("steps")).cast("int").alias("depth"),
        F.when(~loop, F.col("ptr")).alias("top_id"),
        F.when(loop, "loop").otherwise(F.col("end")).alias("status"),
    )
