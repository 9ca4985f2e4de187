"""Load headed CSV landing folders into the typed warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.common import run_concurrently
from storeledger.operators.merge import merge_sales
from storeledger.operators.quality import failing_columns
from storeledger.operators.surrogate import assign_surrogate_ids
from storeledger.plans.warehouse import ITEM_ID_ORDER
from storeledger.schemas import LANDING_TARGETS, SALE_ITEM_LINE_COLUMNS, TABLES
from storeledger.sources.landing import read_csv_text
from storeledger.sources.warehouse import Warehouse, conform_column, fitted

FACTS = ("sales_raw", "sale_items_raw", "inventory_transactions")

#: Wide enough for any sum of amounts, so that an amount is judged before it is stored and never cut.
WIDE_MONEY = T.DecimalType(28, 2)


def typed_rows(text: DataFrame, dataset: str) -> DataFrame:
    """The columns of a CSV dataset with the types of its table, plus ``_row`` (the row as JSON) and
    ``_unread``: the columns whose text is not a value of their type."""
    values, unread = [], []
    for column in TABLES[LANDING_TARGETS[dataset]].columns:
        if column.name in text.columns:
            money = isinstance(column.dtype, T.DecimalType) and column.dtype.scale == WIDE_MONEY.scale
            value = fitted(F.col(column.name), T.StringType(), WIDE_MONEY if money else column.dtype)
            values.append(value.alias(column.name))
            if not isinstance(column.dtype, T.StringType):
                unread.append(F.when((F.btrim(column.name) != "") & value.isNull(), F.lit(column.name)))
    return text.select(*values, F.to_json(F.struct("*")).alias("_row"), F.array_compact(F.array(*unread)).alias("_unread"))


def load_csv_landing(spark: SparkSession, landing_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the warehouse's tables by the CSV datasets under ``landing_root``; returns one row per table.

    A row that lacks a required value or breaks its table's rules is set aside
    whole in ``Warehouse.misfits``, with the failing columns.  Landed sales are
    merged first and judged as merged sales; a landed sale whose text cannot be
    read as a date or number is set aside before that, under ``sales_raw``.
    Dimensions are loaded before facts, and any read or write error is raised.
    """
    wh = warehouse or Warehouse(spark)
    wh.create_tables()
    text = {name: read_csv_text(spark, landing_root, name) for name in LANDING_TARGETS}

    def load(dataset: str) -> None:
        target, rows = LANDING_TARGETS[dataset], typed_rows(text[dataset], dataset)
        if dataset == "sales_raw":
            unread = rows.where(F.size("_unread") > 0)
            wh.set_aside(unread.select(F.col("_unread").alias("failing_columns"), F.col("_row").alias("row")), dataset, "overwrite")
            lines = text["sale_items_raw"].select("sale_id")
            merged = merge_sales(rows.where(F.size("_unread") == 0), lines, money=WIDE_MONEY)
            rows = merged.select("*", F.to_json(F.struct("*")).alias("_row"), F.array().cast("array<string>").alias("_unread"))
        columns = [c for c in rows.columns if not c.startswith("_")]
        values = rows.select(*columns)
        # Amounts are still wider than their columns.
        declared = {c.name: conform_column(values, c) for c in TABLES[target].columns if c.name in columns}
        too_large = F.array_compact(F.array(*[F.when(F.col(n).isNotNull() & v.isNull(), F.lit(n)) for n, v in declared.items()]))
        failing = F.array_union(F.array_union("_unread", failing_columns(dataset, values)), too_large)
        judged = rows.withColumn("_failing", failing)
        kept = judged.where(F.size("_failing") == 0).select(*declared.values())
        if dataset == "sale_items_raw":
            kept = assign_surrogate_ids(kept.select(*SALE_ITEM_LINE_COLUMNS), ITEM_ID_ORDER, 0)
        wh.write(kept, target, mode="overwrite")
        failed = judged.where(F.size("_failing") > 0)
        wh.set_aside(failed.select(F.col("_failing").alias("failing_columns"), F.col("_row").alias("row")), target, "overwrite")

    run_concurrently({name: (lambda n=name: load(n)) for name in LANDING_TARGETS if name not in FACTS})
    run_concurrently({name: (lambda n=name: load(n)) for name in FACTS})

    failed = wh.misfits().groupBy(F.col("dataset").alias("table_name")).agg(F.count("*").alias("rows_quarantined"))
    sizes = [
        text[dataset]
        .agg(F.lit(target).alias("table_name"), F.count("*").alias("rows_read"))
        .join(wh.read(target).agg(F.lit(target).alias("table_name"), F.count("*").alias("rows_stored")), "table_name")
        for dataset, target in LANDING_TARGETS.items()
    ]
    return reduce(DataFrame.union, sizes).join(failed, "table_name", "left").select(
        "table_name", "rows_read", F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined"), "rows_stored"
    )
