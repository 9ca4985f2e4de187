"""DuckDB statements that state what the quality jobs return."""

from storeledger.plans.sales_sql import MERGED_SALES_CTES

ORPHAN_SALE_ITEMS_SQL = """
SELECT sale_id, count(*) AS line_count, CAST(sum(item_total) AS DECIMAL(16,2)) AS line_total
FROM sale_items_raw WHERE sale_id NOT IN (SELECT sale_id FROM sales_raw) GROUP BY sale_id
"""

SALE_TOTAL_RECONCILIATION_SQL = f"""WITH {MERGED_SALES_CTES},
b AS (SELECT sale_id, CAST(coalesce(sum(item_total), 0) AS DECIMAL(14,2)) AS ls, count(*) AS n FROM sale_items_raw
      GROUP BY sale_id),
j AS (SELECT m.sale_id, m.subtotal, m.total, m.tax, b.ls, b.n,
             CAST(round(b.ls * 0.0825, 2) AS DECIMAL(14,2)) AS line_tax
      FROM merged_sales m LEFT JOIN b USING (sale_id)),
s AS (SELECT *, CASE WHEN n IS NULL THEN 'no_lines'
                     WHEN subtotal IS NULL OR subtotal <> ls THEN 'subtotal_mismatch'
                     WHEN total IS NULL OR tax IS NULL OR tax <> line_tax OR total <> ls + line_tax THEN 'total_mismatch' END AS status FROM j)
SELECT sale_id, status, CAST(subtotal AS DECIMAL(14,2)) AS stated_subtotal, CAST(ls AS DECIMAL(14,2)) AS line_subtotal,
       CAST(subtotal - ls AS DECIMAL(14,2)) AS subtotal_diff
FROM s WHERE status IS NOT NULL"""

DUPLICATE_CUSTOMERS_BY_EMAIL_SQL = """
WITH k AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, customer_id FROM customers),
g AS (SELECT email_key, list_sort(list(customer_id)) AS customer_ids, count(*) AS id_count FROM k
      WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key)
SELECT * FROM g WHERE id_count >= 2
"""


def _pk(table: str, key: tuple[str, ...]) -> str:
    parts = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    cols = ", ".join(key)
    return (
        f"SELECT '{table}' AS table_name, {parts} AS key_value, count(*) AS row_count FROM {table} "
        f"GROUP BY {cols} HAVING count(*) > 1 OR bool_or({nulls})"
    )


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _pk(t, k)
    for t, k in (
        ("departments", ("dept_id",)),
        ("warehouses", ("warehouse_id",)),
        ("suppliers", ("supplier_id",)),
        ("products", ("product_id",)),
        ("customers", ("customer_id",)),
        ("employees", ("employee_id",)),
        ("inventory_transactions", ("transaction_id",)),
        ("sales_raw", ("sale_id",)),
        ("sale_items_raw", ("sale_id", "product_id")),
    )
)

_REQ = {
    "departments": ("dept_id", "name"),
    "warehouses": ("warehouse_id",),
    "suppliers": ("supplier_id", "name"),
    "products": ("product_id", "name", "price"),
    "customers": ("customer_id",),
    "employees": ("employee_id",),
    "sales_raw": ("sale_id", "sale_date", "sale_time", "subtotal", "tax", "total"),
    "sale_items_raw": ("sale_id", "product_id", "quantity", "unit_price", "item_total"),
    "inventory_transactions": ("transaction_id", "transaction_date", "transaction_time", "transaction_type", "quantity"),
}


def _nn(table: str, col: str) -> str:
    cond = f"{col} IS NULL"
    if (table, col) == ("sales_raw", "sale_time"):
        cond = f"({col} IS NULL OR trim({col}, ' \t\n\r') = '')"
    return f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {cond}) AS violating_rows FROM {table}"


NOT_NULL_VIOLATIONS_SQL = (
    "SELECT * FROM (\n" + "\nUNION ALL\n".join(_nn(t, c) for t, cols in _REQ.items() for c in cols) + "\n) WHERE violating_rows > 0"
)

_FKS = (
    ("products", "dept_id", "departments", "dept_id", "error"),
    ("products", "warehouse_id", "warehouses", "warehouse_id", "error"),
    ("products", "supplier_id", "suppliers", "supplier_id", "error"),
    ("employees", "dept_id", "departments", "dept_id", "error"),
    ("employees", "reports_to", "employees", "employee_id", "warning"),
    ("warehouses", "manager_id", "employees", "employee_id", "error"),
    ("sales_raw", "customer_id", "customers", "customer_id", "error"),
    ("sales_raw", "employee_id", "employees", "employee_id", "error"),
    ("sales_raw", "dept_id", "departments", "dept_id", "error"),
    ("sale_items_raw", "product_id", "products", "product_id", "error"),
    ("inventory_transactions", "product_id", "products", "product_id", "error"),
    ("inventory_transactions", "from_warehouse", "warehouses", "warehouse_id", "error"),
    ("inventory_transactions", "to_warehouse", "warehouses", "warehouse_id", "error"),
    ("inventory_transactions", "employee_id", "employees", "employee_id", "error"),
)

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, CAST({col} AS VARCHAR) AS missing_value, "
    f"'{sev}' AS severity, count(*) AS row_count FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pc, sev in _FKS
)
