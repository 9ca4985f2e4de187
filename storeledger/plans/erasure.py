"""Erase dormant customers' personal data from every table and file that holds it, and leave the sales figures as they are."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.common import new_run_dir, read_table
from storeledger.operators.analytics import WALK_IN_CUSTOMER
from storeledger.plans.events import run_topic_ingest
from storeledger.plans.sales import merged_sales
from storeledger.streaming.ingest import ARCHIVE_OPTIONS, IngestOptions, SaleEventIngest

#: The customer of an event's text, which may break off later.
PAYLOAD_CUSTOMER = r'"customer_id"\s*:\s*"((?:[^"\\]|\\.)*)"'


def dormant_customers(customers: DataFrame, sales: DataFrame, since: str) -> DataFrame:
    """``customer_id`` of customers who neither joined nor bought anything on or after ``since``; the walk-in account never is."""
    day = F.lit(since).cast("date")
    latest = customers.groupBy("customer_id").agg(F.max(F.greatest("join_date", "last_purchase_date")).alias("latest"))
    quiet = latest.where((F.col("customer_id") != WALK_IN_CUSTOMER) & F.coalesce(F.col("latest") < day, F.lit(True)))
    active = sales.where(F.col("sale_date") >= day).select("customer_id").distinct()
    return quiet.select("customer_id").join(active, "customer_id", "left_anti")


def without_customer(event: Column) -> Column:
    """A JSON event whose ``customer_id`` is null; all its other fields stay as they were sent."""
    fields = F.try_variant_get(event, "$", "map<string,variant>")
    return F.to_variant_object(F.transform_values(fields, lambda name, value: F.when(name == "customer_id", F.parse_json(F.lit("null"))).otherwise(value)))


@dataclass(frozen=True)
class CustomerStores:
    """Where customers' data lies: the customers table, the sales fact by load, and the stream's archive and quarantine."""

    spark: SparkSession
    customers_path: str
    sales_path: str
    ingest: SaleEventIngest

    def _redact(self, path: str, rows: DataFrame, customer: Column, dormant: DataFrame, column: str, new: Column, **options: str) -> tuple[int, int, int]:
        """Put ``new`` in ``column`` of dormant customers' rows at ``path``, and rewrite only the partitions that hold some."""
        parts = [c for c in ("load_id", "stream_id", "batch_id") if c in rows.columns]
        marks = dormant.select(F.col("customer_id").alias("_customer"), F.lit(True).alias("_dormant"))
        held = rows.withColumn("_customer", customer).join(marks, "_customer", "left")
        by_part = held.groupBy(*parts).agg(F.count("*").alias("n"), F.count("_dormant").alias("erased")).persist()
        total, erased = by_part.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("erased"), F.lit(0))).first()
        if erased:
            touched = held.join(by_part.where("erased > 0").select(*parts), parts, "left_semi")
            changed = touched.withColumn(column, F.when(F.col("_dormant"), new).otherwise(F.col(column))).select(*rows.columns)
            writer = changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
            writer.options(**options).format("json" if options else "parquet").save(path)
        by_part.unpersist()
        return total, erased, total

    def erase(self, dormant: DataFrame) -> list[tuple[str, int, int, int]]:
        """Erase ``dormant`` customers everywhere; gives each store's rows before, rows erased and rows after."""
        spark, ingest, nothing = self.spark, self.ingest, F.lit(None).cast("string")
        customers, kept_path = spark.read.parquet(self.customers_path), new_run_dir(spark, "kept-customers")
        customers.join(dormant, "customer_id", "left_anti").write.parquet(kept_path)
        before, after = customers.count(), spark.read.parquet(kept_path).count()

        sales = spark.read.parquet(self.sales_path)
        sales_erased = self._redact(self.sales_path, sales, F.col("customer_id"), dormant, "customer_id", nothing)

        sent = F.try_variant_get("event", "$.customer_id", "variant")
        sent = F.when(F.schema_of_variant(sent) == "STRING", F.try_variant_get(sent, "$", "string"))
        event, archive = without_customer(F.col("event")), ingest.path("archive")
        events_erased = self._redact(archive, ingest.read_archived_events(), sent, dormant, "event", event, **ARCHIVE_OPTIONS)

        quarantine = ingest.path("quarantine")
        named = F.regexp_extract("payload", PAYLOAD_CUSTOMER, 1)  # empty without a customer
        payloads_erased = self._redact(quarantine, spark.read.parquet(quarantine), named, dormant, "payload", nothing)

        # Last, so that a run that stops before it finds the same customers again.
        spark.read.parquet(kept_path).write.mode("overwrite").parquet(self.customers_path)
        return [
            ("customers", before, before - after, after),
            ("sales_fact", *sales_erased),
            ("event_archive", *events_erased),
            ("event_quarantine", *payloads_erased),
        ]


def stored_customers(spark: SparkSession, root: str) -> CustomerStores:
    """The customers as landed, and the tables that batch loads and the event stream make of their sales."""
    work = new_run_dir(spark, "customer-stores")
    read_table(spark, root, "customers").write.parquet(f"{work}/customers")
    merged_sales(spark, root).write.parquet(f"{work}/sales_fact/load_id=batch")
    ingest = run_topic_ingest(spark, root, IngestOptions(sales_fact_root=f"{work}/sales_fact"), work=f"{work}/stream")
    return CustomerStores(spark, f"{work}/customers", f"{work}/sales_fact", ingest)


def erase_dormant(stores: CustomerStores, since: str) -> DataFrame:
    """One row per store: ``store, rows_before, rows_erased, rows_after``."""
    spark, path = stores.spark, new_run_dir(stores.spark, "dormant-customers")
    dormant_customers(spark.read.parquet(stores.customers_path), spark.read.parquet(stores.sales_path), since).write.parquet(path)
    dormant = spark.read.parquet(path)
    erased = stores.erase(dormant)
    spark.createDataFrame([], dormant.schema).write.mode("overwrite").parquet(path)  # this list names them too
    return spark.createDataFrame(erased, "store string, rows_before bigint, rows_erased bigint, rows_after bigint")


def customer_data_erasure(spark: SparkSession, root: str, since: str = "2024-01-01") -> DataFrame:
    """Erase customers without a sign of life on or after ``since`` from all stores."""
    return erase_dormant(stored_customers(spark, root), since)
