"""Analytics, inventory and approximate-report jobs over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.common import read_table
from storeledger.operators import analytics as A
from storeledger.operators import events as E
from storeledger.operators import inventory as INV
from storeledger.plans.sales import merged_sales


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def customer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend per customer with quintile scores."""
    return A.customer_purchase_summary(merged_sales(spark, root), _t(spark, root, "customers"))


def product_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """The thousand product pairs most often bought together, with support and lift."""
    return A.product_pair_cooccurrence(_t(spark, root, "sale_items_raw"))


def top_products_per_department(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products by revenue per department and month."""
    return A.top_products_per_department(_t(spark, root, "sale_items_raw"), merged_sales(spark, root), _t(spark, root, "products"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention by first-purchase cohort."""
    return A.customer_cohort_retention(merged_sales(spark, root))


def store_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily transactions, sales, average ticket and customers per store."""
    return A.store_daily_sales(merged_sales(spark, root))


def sales_by_customer_segment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per customer segment."""
    return A.sales_by_customer_segment(merged_sales(spark, root), _t(spark, root, "customers"))


def monthly_department_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per department with the change on the month before."""
    return A.monthly_department_sales(merged_sales(spark, root))


def sales_rollup_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales rolled up by month, department and store with subtotals."""
    return A.sales_rollup(merged_sales(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each payment method's share of each store's monthly transactions."""
    return A.payment_method_mix(merged_sales(spark, root))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales by weekday and hour of day."""
    return A.hourly_sales_profile(merged_sales(spark, root))


def department_revenue_vs_plan(spark: SparkSession, root: str) -> DataFrame:
    """Yearly department sales against stated annual revenue."""
    return A.department_revenue_vs_plan(merged_sales(spark, root), _t(spark, root, "departments"))


def employee_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Employees ranked by monthly sales within their department."""
    return A.employee_sales_ranking(merged_sales(spark, root), _t(spark, root, "employees"))


def discount_impact_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Discounted against full-price lines per department and month."""
    return A.discount_impact_by_department(_t(spark, root, "sale_items_raw"), merged_sales(spark, root), _t(spark, root, "products"))


def product_gross_margin(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost of goods and margin per product sold."""
    return A.product_gross_margin(_t(spark, root, "sale_items_raw"), _t(spark, root, "products"))


def supplier_sales_share(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's line revenue and share of all line revenue."""
    return A.supplier_sales_share(_t(spark, root, "sale_items_raw"), _t(spark, root, "products"), _t(spark, root, "suppliers"))


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Active products never sold, by batch lines or by stream events."""
    batch = _t(spark, root, "sale_items_raw").select("product_id")
    stream = E.event_items(E.decode_events(_t(spark, root, "sale_events"))).select("product_id")
    return A.unsold_products(_t(spark, root, "products"), batch.unionByName(stream))


def approx_daily_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per day from HLL sketches."""
    return A.approx_daily_unique_customers(merged_sales(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter products by line count."""
    return A.approx_top_products(_t(spark, root, "sale_items_raw"))


def approx_basket_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of sale totals per department."""
    return A.approx_basket_total_quantiles(merged_sales(spark, root))


def daily_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Four-week daily sales forecast per department."""
    return A.daily_sales_forecast(merged_sales(spark, root))


def stock_on_hand(spark: SparkSession, root: str) -> DataFrame:
    """Current stock per product and warehouse."""
    return INV.stock_on_hand(_t(spark, root, "inventory_transactions"))


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Active products at or below their reorder level."""
    return INV.reorder_alerts(_t(spark, root, "inventory_transactions"), _t(spark, root, "products"))


def inventory_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day stock per warehouse."""
    return INV.inventory_daily_balance(_t(spark, root, "inventory_transactions"))


def inventory_valuation_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Value of stock on hand per warehouse at the latest unit cost."""
    return INV.inventory_valuation_by_warehouse(_t(spark, root, "inventory_transactions"))


def warehouse_transfer_flows(spark: SparkSession, root: str) -> DataFrame:
    """Units moved between warehouse pairs per month."""
    return INV.warehouse_transfer_flows(_t(spark, root, "inventory_transactions"))


def pick_sale_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Units picked for each sale against units sold on its lines."""
    return INV.pick_sale_reconciliation(_t(spark, root, "inventory_transactions"), _t(spark, root, "sale_items_raw"))


def inventory_stockout_days(spark: SparkSession, root: str) -> DataFrame:
    """Days each product was out of stock per warehouse, to the end of the movement history."""
    return INV.inventory_stockout_days(_t(spark, root, "inventory_transactions"))
