"""DuckDB statements that state what the warehouse jobs return."""

from storeledger.plans.sales_sql import MERGED_SALES_CTES, METRICS_DAILY_SQL, SALES_DUPLICATE_MERGE_SQL

LANDING_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, true AS present, count(*) AS row_count FROM {t}"
    for t in (
        "departments",
        "warehouses",
        "suppliers",
        "products",
        "customers",
        "employees",
        "sales_raw",
        "sale_items_raw",
        "inventory_transactions",
    )
)

CSV_LANDING_EXPORT_SQL = "SELECT * FROM customers"

WAREHOUSE_TABLE_APPEND_SQL = "SELECT * FROM departments UNION ALL SELECT * FROM departments"

SALES_FACT_PARTITIONED_WRITE_SQL = f"""WITH {MERGED_SALES_CTES}
SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month FROM merged_sales"""

SURROGATE_ITEM_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sale_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
            unit_price NULLS FIRST, item_total NULLS FIRST, discount_percent NULLS FIRST) AS BIGINT) AS sale_item_id,
       sale_id, product_id, quantity, unit_price, discount_percent, item_total
FROM sale_items_raw
"""

SALES_FACT_INCREMENTAL_MERGE_SQL = SALES_DUPLICATE_MERGE_SQL

METRICS_DAILY_INCREMENTAL_REFRESH_SQL = METRICS_DAILY_SQL
