"""DuckDB statements that state what the sales jobs return, over views named like the landing tables.

They are the independent check of :mod:`storeledger.plans.sales`: each
computes the same result with plain SQL, one value at a time.
"""

# A valid time of day normalised to HH:MM:SS.ffffff, or NULL.
_TIME_NORM = (
    "CASE WHEN regexp_full_match(sale_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{1,6})?') "
    "THEN substr(sale_time, 1, 8) || '.' || rpad(regexp_extract(sale_time, '\\.([0-9]{1,6})$', 1), 6, '0') END"
)


def _mode_cte(column: str) -> str:
    return (
        f"mode_{column} AS (SELECT sale_id, first(v ORDER BY n DESC, v) AS v FROM "
        f"(SELECT sale_id, {column} AS v, count(*) AS n FROM sales_raw WHERE {column} IS NOT NULL GROUP BY 1, 2) "
        f"GROUP BY sale_id)"
    )


_MODE_COLUMNS = ("customer_id", "employee_id", "dept_id", "payment_method", "store_id", "register_id")

# Common table expressions ending in ``merged_sales``: one row per sale_id of sales_raw.
MERGED_SALES_CTES = (
    ",\n".join(_mode_cte(c) for c in _MODE_COLUMNS)
    + ",\n"
    + f"""merge_base AS (
  SELECT sale_id, min(sale_date) AS sale_date, min({_TIME_NORM}) AS sale_time,
         sum(subtotal) AS subtotal, sum(tax) AS tax, sum(total) AS total
  FROM sales_raw GROUP BY sale_id),
merge_items AS (SELECT sale_id, count(*) AS items_count FROM sale_items_raw GROUP BY sale_id),
merged_sales AS (
  SELECT b.sale_id, c.v AS customer_id, e.v AS employee_id, b.sale_date, b.sale_time, d.v AS dept_id,
         CAST(b.subtotal AS DECIMAL(10,2)) AS subtotal, CAST(b.tax AS DECIMAL(10,2)) AS tax,
         CAST(b.total AS DECIMAL(10,2)) AS total, p.v AS payment_method, s.v AS store_id, r.v AS register_id,
         CAST(i.items_count AS INTEGER) AS items_count
  FROM merge_base b
  LEFT JOIN mode_customer_id c USING (sale_id) LEFT JOIN mode_employee_id e USING (sale_id)
  LEFT JOIN mode_dept_id d USING (sale_id) LEFT JOIN mode_payment_method p USING (sale_id)
  LEFT JOIN mode_store_id s USING (sale_id) LEFT JOIN mode_register_id r USING (sale_id)
  LEFT JOIN merge_items i USING (sale_id))"""
)


def half_up_sql(num_cents: str, den: str, scale: int = 2) -> str:
    """round(num/den) half away from zero on integers, then shifted to ``scale`` places."""
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
        f"sign({num_cents}) * sign({den}) * ((2 * abs({num_cents}) + abs({den})) // (2 * abs({den}))) END) "
        f"/ {10 ** scale}"
    )


SALES_DUPLICATE_MERGE_SQL = f"WITH {MERGED_SALES_CTES}\nSELECT * FROM merged_sales"

ITEMS_PER_SALE_SQL = """
SELECT sale_id, count(*) AS items_count, sum(quantity) AS units FROM sale_items_raw GROUP BY sale_id
"""

DUPLICATE_KEY_STATS_SQL = """
WITH k AS (SELECT sale_id, count(*) AS n FROM sales_raw GROUP BY sale_id)
SELECT sum(n) AS total_rows, count(*) AS distinct_keys, sum(n) - count(*) AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS keys_repeated, sum(n) > count(*) AS has_duplicates
FROM k
"""

METRICS_DAILY_SQL = f"""WITH {MERGED_SALES_CTES},
d AS (SELECT sale_date, count(*) AS n, sum(total) AS s, count(DISTINCT customer_id) AS u
      FROM merged_sales WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT sale_date AS day_date, CAST(n AS INTEGER) AS transaction_count, CAST(s AS DECIMAL(14,2)) AS total_sales,
       CAST({half_up_sql("CAST(s * 100 AS HUGEINT)", "n")} AS DECIMAL(10,2)) AS avg_transaction_value,
       CAST(u AS INTEGER) AS unique_customers
FROM d"""

METRICS_DEPARTMENT_SQL = f"""WITH {MERGED_SALES_CTES},
d AS (SELECT dept_id, sale_date, count(*) AS n, sum(total) AS s, count(DISTINCT customer_id) AS u
      FROM merged_sales WHERE sale_date IS NOT NULL AND dept_id IS NOT NULL GROUP BY dept_id, sale_date),
t AS (SELECT sale_date, sum(s) AS day_s FROM d GROUP BY sale_date)
SELECT d.dept_id, dep.name, CAST(n AS INTEGER) AS transaction_count, CAST(s AS DECIMAL(14,2)) AS total_sales,
       CAST({half_up_sql("CAST(s * 100 AS HUGEINT)", "n")} AS DECIMAL(10,2)) AS avg_transaction_value,
       CAST(u AS INTEGER) AS unique_customers,
       CAST({half_up_sql("CAST(s * 1000000 AS HUGEINT)", "CAST(day_s * 100 AS HUGEINT)", 4)} AS DECIMAL(5,4))
         AS market_share,
       d.sale_date AS report_date
FROM d JOIN t USING (sale_date) LEFT JOIN departments dep ON dep.dept_id = d.dept_id"""

METRICS_PRODUCT_SQL = f"""WITH {MERGED_SALES_CTES},
l AS (SELECT i.*, m.sale_date FROM sale_items_raw i JOIN merged_sales m USING (sale_id)
      WHERE m.sale_date IS NOT NULL AND i.product_id IS NOT NULL),
a AS (SELECT product_id, sale_date, sum(quantity) AS units, sum(item_total) AS s, sum(unit_price) AS ps,
             count(unit_price) AS pn, count(DISTINCT sale_id) AS tx FROM l GROUP BY product_id, sale_date),
p AS (SELECT product_id, first((name, category, dept_id) ORDER BY name NULLS FIRST, category NULLS FIRST,
                                     dept_id NULLS FIRST) AS t FROM products GROUP BY product_id)
SELECT a.product_id, p.t[1] AS name, p.t[2] AS category, CAST(p.t[3] AS INTEGER) AS dept_id,
       CAST(units AS INTEGER) AS units_sold, CAST(s AS DECIMAL(14,2)) AS total_sales,
       CAST({half_up_sql("CAST(ps * 100 AS HUGEINT)", "pn")} AS DECIMAL(10,2)) AS avg_price,
       CAST(tx AS INTEGER) AS transaction_count,
       CAST({half_up_sql("CAST(s * 100 AS HUGEINT)", "units")} AS DECIMAL(10,2)) AS revenue_per_unit,
       a.sale_date AS report_date
FROM a LEFT JOIN p USING (product_id)"""

SALES_LINE_DETAIL_SQL = f"""
WITH {MERGED_SALES_CTES},
p AS (SELECT product_id, min(name) AS product_name, min(category) AS category, min(supplier_id) AS supplier_id
      FROM products GROUP BY product_id),
c AS (SELECT customer_id, min(segment) AS segment FROM customers GROUP BY customer_id),
s AS (SELECT supplier_id, min(name) AS supplier_name FROM suppliers GROUP BY supplier_id),
d AS (SELECT dept_id, min(name) AS department FROM departments GROUP BY dept_id)
SELECT i.sale_id, i.product_id, i.quantity, i.unit_price, i.discount_percent, i.item_total,
       m.sale_date, m.store_id, m.payment_method, m.customer_id, m.employee_id, m.dept_id,
       d.department, c.segment, p.product_name, p.category, p.supplier_id, s.supplier_name
FROM sale_items_raw i
LEFT JOIN merged_sales m USING (sale_id)
LEFT JOIN p ON p.product_id = i.product_id
LEFT JOIN s ON s.supplier_id = p.supplier_id
LEFT JOIN c ON c.customer_id = m.customer_id
LEFT JOIN d ON d.dept_id = m.dept_id
"""

CUSTOMER_MASTER_MERGE_SQL = f"""
WITH RECURSIVE {MERGED_SALES_CTES},
keyed AS (SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS k
          FROM customers WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM keyed a JOIN keyed b ON a.k = b.k WHERE a.k <> ''),
reach AS (SELECT DISTINCT customer_id AS a, customer_id AS b FROM keyed
          UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
masters AS (SELECT a AS customer_id, min(b) AS master_id FROM reach GROUP BY a),
bought AS (SELECT master_id, count(*) AS n, sum(total) AS spend, min(sale_date) AS first_day, max(sale_date) AS last_day
           FROM merged_sales JOIN masters USING (customer_id) GROUP BY master_id),
people AS (SELECT master_id, list(customer_id ORDER BY customer_id) AS customer_ids FROM masters GROUP BY master_id)
SELECT master_id, customer_ids, coalesce(n, 0)::BIGINT AS purchases, coalesce(spend, 0)::DECIMAL(16,2) AS spend,
       first_day AS first_purchase, last_day AS last_purchase
FROM people LEFT JOIN bought USING (master_id)
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {MERGED_SALES_CTES},
bought AS (SELECT DISTINCT m.customer_id, i.product_id FROM sale_items_raw i JOIN merged_sales m USING (sale_id)
           WHERE m.customer_id <> 'CUST0000000000' AND i.product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
          FROM bought x JOIN bought y USING (customer_id) WHERE x.product_id <> y.product_id GROUP BY 1, 2),
alike AS (SELECT a, b, pairs.n / (na.n + nb.n - pairs.n) AS score
            FROM pairs JOIN buyers na ON na.product_id = a JOIN buyers nb ON nb.product_id = b
            WHERE b IN (SELECT product_id FROM products WHERE coalesce(is_active, true))),
best AS (SELECT customer_id, b AS product_id, max(score) AS score, first(a ORDER BY score DESC, a) AS because_of
         FROM bought JOIN alike ON a = product_id
         WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = bought.customer_id AND o.product_id = b)
         GROUP BY customer_id, b)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INT AS position,
       product_id, score, because_of
FROM best QUALIFY position <= 10
"""
