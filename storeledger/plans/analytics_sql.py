"""DuckDB statements that state what the analytics and inventory jobs return, over views named like the landing tables."""

from storeledger.plans.sales_sql import MERGED_SALES_CTES, half_up_sql

_M = f"WITH {MERGED_SALES_CTES}"


def _month(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"


STORE_DAILY_SALES_SQL = f"""{_M},
d AS (SELECT store_id, sale_date, count(*) AS n, sum(total) AS s, count(DISTINCT customer_id) AS u
      FROM merged_sales WHERE sale_date IS NOT NULL GROUP BY store_id, sale_date)
SELECT store_id, sale_date, n AS transaction_count, CAST(s AS DECIMAL(16,2)) AS total_sales,
       CAST({half_up_sql("CAST(s * 100 AS HUGEINT)", "n")} AS DECIMAL(10,2)) AS avg_ticket, u AS unique_customers
FROM d"""

MONTHLY_DEPARTMENT_SALES_SQL = f"""{_M},
m AS (SELECT dept_id, {_month("sale_date")} AS month, count(*) AS n, CAST(sum(total) AS DECIMAL(14,2)) AS s
      FROM merged_sales WHERE sale_date IS NOT NULL AND dept_id IS NOT NULL GROUP BY 1, 2)
SELECT a.dept_id, a.month, a.n AS transaction_count, a.s AS total_sales, b.s AS prev_total_sales,
       CAST({half_up_sql("CAST((a.s - b.s) * 1000000 AS HUGEINT)", "CAST(b.s * 100 AS HUGEINT)")} AS DECIMAL(10,2))
         AS change_pct
FROM m a LEFT JOIN m b ON b.dept_id = a.dept_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

SALES_ROLLUP_CUBE_SQL = f"""{_M},
s AS (SELECT dept_id, store_id, {_month("sale_date")} AS month, total FROM merged_sales WHERE sale_date IS NOT NULL)
SELECT 'dept_store_month' AS level, dept_id, store_id, month, count(*) AS transaction_count,
       CAST(sum(total) AS DECIMAL(16,2)) AS total_sales FROM s GROUP BY dept_id, store_id, month
UNION ALL
SELECT 'dept_month', dept_id, NULL, month, count(*), CAST(sum(total) AS DECIMAL(16,2)) FROM s GROUP BY dept_id, month
UNION ALL
SELECT 'month', NULL, NULL, month, count(*), CAST(sum(total) AS DECIMAL(16,2)) FROM s GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), CAST(sum(total) AS DECIMAL(16,2)) FROM s"""

_METHOD = """CASE lower(trim(payment_method)) WHEN 'credit card' THEN 'credit_card' WHEN 'debit card' THEN 'debit_card'
  WHEN 'cash' THEN 'cash' WHEN 'mobile payment' THEN 'mobile_payment' WHEN 'gift card' THEN 'gift_card'
  ELSE 'other' END"""


def _share(name: str) -> str:
    num = f"count(*) FILTER (WHERE m = '{name}')"
    return f"CAST({half_up_sql(f'{num} * 10000', 'count(*)', 4)} AS DECIMAL(5,4)) AS {name}"


PAYMENT_METHOD_MIX_SQL = f"""{_M},
s AS (SELECT store_id, {_month("sale_date")} AS month, {_METHOD} AS m FROM merged_sales WHERE sale_date IS NOT NULL)
SELECT store_id, month, {", ".join(_share(c) for c in ("credit_card", "debit_card", "cash", "mobile_payment", "gift_card", "other"))}
FROM s GROUP BY store_id, month"""

HOURLY_SALES_PROFILE_SQL = f"""{_M},
h AS (SELECT isodow(sale_date) AS weekday, CAST(substr(sale_time, 1, 2) AS INTEGER) AS hour, count(*) AS n,
             sum(total) AS s
      FROM merged_sales WHERE sale_date IS NOT NULL AND sale_time IS NOT NULL GROUP BY 1, 2)
SELECT CAST(weekday AS INTEGER) AS weekday, hour, n AS transaction_count, CAST(s AS DECIMAL(16,2)) AS total_sales,
       CAST({half_up_sql("CAST(s * 100 AS HUGEINT)", "n")} AS DECIMAL(10,2)) AS avg_total
FROM h"""

DEPARTMENT_REVENUE_VS_PLAN_SQL = f"""{_M},
y AS (SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS year FROM merged_sales WHERE sale_date IS NOT NULL),
a AS (SELECT dept_id, CAST(year(sale_date) AS INTEGER) AS year, sum(total) AS actual FROM merged_sales
      WHERE sale_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT d.dept_id, y.year, d.annual_revenue FROM departments d, y)
SELECT g.dept_id, g.year, CAST(coalesce(a.actual, 0) AS DECIMAL(16,2)) AS actual,
       CAST(g.annual_revenue AS DECIMAL(12,2)) AS plan,
       CAST({half_up_sql("CAST(coalesce(a.actual, 0) * 1000000 AS HUGEINT)", "CAST(g.annual_revenue * 100 AS HUGEINT)", 4)}
            AS DECIMAL(10,4)) AS attainment
FROM g LEFT JOIN a USING (dept_id, year)"""

EMPLOYEE_SALES_RANKING_SQL = f"""{_M},
e AS (SELECT employee_id, dept_id FROM employees WHERE dept_id IS NOT NULL),
s AS (SELECT e.dept_id, {_month("m.sale_date")} AS month, m.employee_id, sum(m.total) AS t, count(*) AS n
      FROM merged_sales m JOIN e USING (employee_id) WHERE m.sale_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT dept_id, month, employee_id, CAST(t AS DECIMAL(16,2)) AS total_sales, n AS transactions,
       CAST(rank() OVER (PARTITION BY dept_id, month ORDER BY t DESC) AS INTEGER) AS sales_rank
FROM s"""

_LINES = f"""l AS (SELECT i.*, m.sale_date FROM sale_items_raw i JOIN merged_sales m USING (sale_id)
      WHERE m.sale_date IS NOT NULL)"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""{_M}, {_LINES},
pd AS (SELECT product_id, min(dept_id) AS dept_id FROM products GROUP BY product_id),
r AS (SELECT pd.dept_id, {_month("l.sale_date")} AS month, l.product_id, sum(l.item_total) AS revenue,
             sum(l.quantity) AS units
      FROM l JOIN pd USING (product_id) WHERE l.product_id IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY dept_id, month ORDER BY revenue DESC, product_id) AS rk FROM r)
SELECT dept_id, month, CAST(rk AS INTEGER) AS product_rank, product_id, CAST(revenue AS DECIMAL(16,2)) AS revenue,
       CAST(units AS BIGINT) AS units
FROM k WHERE rk <= 10"""

DISCOUNT_IMPACT_BY_DEPARTMENT_SQL = f"""{_M}, {_LINES},
pd AS (SELECT product_id, min(dept_id) AS dept_id FROM products GROUP BY product_id),
g AS (SELECT pd.dept_id, {_month("l.sale_date")} AS month, coalesce(l.discount_percent > 0, false) AS discounted,
             count(*) AS n, sum(l.quantity) AS q, sum(l.item_total) AS r, sum(l.unit_price) AS ps,
             count(l.unit_price) AS pn
      FROM l LEFT JOIN pd USING (product_id) GROUP BY 1, 2, 3)
SELECT dept_id, month, discounted, n AS line_count, CAST(q AS BIGINT) AS units, CAST(r AS DECIMAL(16,2)) AS revenue,
       CAST({half_up_sql("CAST(ps * 100 AS HUGEINT)", "pn")} AS DECIMAL(10,2)) AS avg_unit_price
FROM g"""

PRODUCT_GROSS_MARGIN_SQL = f"""
WITH p AS (SELECT product_id, sum(quantity) AS units, sum(item_total) AS revenue FROM sale_items_raw
           WHERE product_id IS NOT NULL GROUP BY product_id),
c AS (SELECT product_id, min(cost) AS cost FROM products GROUP BY product_id),
j AS (SELECT p.product_id, p.units, p.revenue, CAST(p.units * c.cost AS DECIMAL(20,2)) AS cogs FROM p LEFT JOIN c USING (product_id))
SELECT product_id, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(16,2)) AS revenue, cogs,
       CAST(revenue - cogs AS DECIMAL(20,2)) AS margin,
       CAST({half_up_sql("CAST((revenue - cogs) * 1000000 AS HUGEINT)", "CAST(revenue * 100 AS HUGEINT)")} AS DECIMAL(10,2))
         AS margin_pct
FROM j"""

SUPPLIER_SALES_SHARE_SQL = f"""
WITH s AS (SELECT product_id, min(supplier_id) AS supplier_id FROM products GROUP BY product_id),
r AS (SELECT s.supplier_id, sum(i.item_total) AS revenue FROM sale_items_raw i LEFT JOIN s USING (product_id)
      GROUP BY s.supplier_id),
t AS (SELECT sum(revenue) AS total FROM r)
SELECT r.supplier_id, sp.name, CAST(r.revenue AS DECIMAL(16,2)) AS revenue,
       CAST({half_up_sql("CAST(r.revenue * 1000000 AS HUGEINT)", "CAST(t.total * 100 AS HUGEINT)", 4)} AS DECIMAL(5,4)) AS share
FROM r CROSS JOIN t LEFT JOIN suppliers sp ON sp.supplier_id = r.supplier_id"""

CUSTOMER_COHORT_RETENTION_SQL = f"""{_M},
cm AS (SELECT DISTINCT customer_id, {_month("sale_date")} AS month FROM merged_sales
       WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> 'CUST0000000000'),
f AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY customer_id),
a AS (SELECT f.cohort_month,
             (year(cm.month) * 12 + month(cm.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS months_since,
             count(*) AS active
      FROM cm JOIN f USING (customer_id) GROUP BY 1, 2),
z AS (SELECT cohort_month, count(*) AS size FROM f GROUP BY 1)
SELECT a.cohort_month, CAST(a.months_since AS INTEGER) AS months_since, z.size AS cohort_size,
       a.active AS active_customers,
       CAST({half_up_sql("a.active * 10000", "z.size", 4)} AS DECIMAL(5,4)) AS retention
FROM a JOIN z USING (cohort_month)"""

SALES_BY_CUSTOMER_SEGMENT_SQL = f"""{_M},
sg AS (SELECT customer_id, min(trim(segment)) AS segment FROM customers GROUP BY customer_id),
s AS (SELECT CASE WHEN m.customer_id IS NULL THEN 'Unknown' ELSE coalesce(sg.segment, 'Unknown') END AS segment,
             {_month("m.sale_date")} AS month, m.total, m.customer_id
      FROM merged_sales m LEFT JOIN sg USING (customer_id) WHERE m.sale_date IS NOT NULL)
SELECT segment, month, count(*) AS transaction_count, CAST(sum(total) AS DECIMAL(16,2)) AS total_sales,
       count(DISTINCT customer_id) AS customers
FROM s GROUP BY segment, month"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""{_M},
c AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id <> 'CUST0000000000'),
p AS (SELECT customer_id, count(*) AS purchases, sum(total) AS spend, max(sale_date) AS last_purchase
      FROM merged_sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT c.customer_id, coalesce(p.purchases, 0) AS purchases, CAST(coalesce(p.spend, 0) AS DECIMAL(16,2)) AS spend,
             p.last_purchase, CAST(DATE '2025-01-01' - p.last_purchase AS INTEGER) AS recency_days
      FROM c LEFT JOIN p USING (customer_id)),
b AS (SELECT * FROM s WHERE purchases > 0),
n AS (SELECT count(*) AS n FROM b),
r AS (SELECT b.customer_id,
        (SELECT count(*) FROM b x WHERE x.last_purchase < b.last_purchase) AS wr,
        (SELECT count(*) FROM b x WHERE x.purchases < b.purchases) AS wf,
        (SELECT count(*) FROM b x WHERE x.spend < b.spend) AS wm,
        b.last_purchase IS NULL AS nr
      FROM b)
SELECT s.customer_id, s.purchases, s.spend, s.last_purchase, s.recency_days,
       CAST(CASE WHEN r.customer_id IS NULL OR r.nr THEN NULL ELSE least(5 * r.wr // n.n + 1, 5) END AS INTEGER) AS r_score,
       CAST(CASE WHEN r.customer_id IS NOT NULL THEN least(5 * r.wf // n.n + 1, 5) END AS INTEGER) AS f_score,
       CAST(CASE WHEN r.customer_id IS NOT NULL THEN least(5 * r.wm // n.n + 1, 5) END AS INTEGER) AS m_score
FROM s LEFT JOIN r USING (customer_id) CROSS JOIN n"""

_LEGS = """legs AS (
  SELECT product_id, to_warehouse AS warehouse_id, quantity AS qty, transaction_date FROM inventory_transactions
    WHERE upper(trim(transaction_type)) IN ('RECEIVE', 'RETURN', 'TRANSFER')
  UNION ALL
  SELECT product_id, from_warehouse, -quantity, transaction_date FROM inventory_transactions
    WHERE upper(trim(transaction_type)) IN ('PICK', 'WRITE_OFF', 'TRANSFER')
  UNION ALL
  SELECT product_id, coalesce(to_warehouse, from_warehouse), quantity, transaction_date FROM inventory_transactions
    WHERE upper(trim(transaction_type)) = 'ADJUST'),
cl AS (SELECT * FROM legs WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL)"""

STOCK_ON_HAND_SQL = f"""WITH {_LEGS}
SELECT product_id, warehouse_id, CAST(sum(qty) AS BIGINT) AS on_hand, max(transaction_date) AS last_movement_date
FROM cl GROUP BY product_id, warehouse_id"""

REORDER_ALERTS_SQL = f"""WITH {_LEGS},
st AS (SELECT product_id, sum(qty) AS stock FROM cl GROUP BY product_id),
p AS (SELECT product_id, max(reorder_level) AS reorder_level FROM products
      WHERE coalesce(is_active, true) AND reorder_level IS NOT NULL GROUP BY product_id)
SELECT p.product_id, CAST(coalesce(st.stock, 0) AS BIGINT) AS stock, p.reorder_level,
       CAST(p.reorder_level - coalesce(st.stock, 0) AS BIGINT) AS shortfall
FROM p LEFT JOIN st USING (product_id) WHERE coalesce(st.stock, 0) <= p.reorder_level"""

INVENTORY_DAILY_BALANCE_SQL = f"""WITH {_LEGS},
d AS (SELECT warehouse_id, transaction_date, sum(qty) AS net FROM cl GROUP BY 1, 2)
SELECT warehouse_id, transaction_date, CAST(net AS BIGINT) AS net_change,
       CAST(sum(net) OVER (PARTITION BY warehouse_id ORDER BY transaction_date) AS BIGINT) AS balance
FROM d"""

INVENTORY_VALUATION_BY_WAREHOUSE_SQL = f"""WITH {_LEGS},
oh AS (SELECT product_id, warehouse_id, sum(qty) AS on_hand FROM cl GROUP BY 1, 2),
c AS (SELECT product_id, arg_max(unit_cost, (transaction_date, transaction_time, transaction_id, unit_cost)) AS cost
      FROM inventory_transactions WHERE unit_cost IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id)
SELECT warehouse_id, count(*) FILTER (WHERE on_hand > 0) AS products,
       CAST(coalesce(sum(on_hand) FILTER (WHERE on_hand > 0), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(on_hand * cost) FILTER (WHERE on_hand > 0), 0) AS DECIMAL(20,2)) AS value
FROM oh LEFT JOIN c USING (product_id) GROUP BY warehouse_id"""

WAREHOUSE_TRANSFER_FLOWS_SQL = f"""
SELECT from_warehouse, to_warehouse, {_month("transaction_date")} AS month, count(*) AS transfers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_value) AS DECIMAL(20,2)) AS value
FROM inventory_transactions
WHERE upper(trim(transaction_type)) = 'TRANSFER' AND from_warehouse IS NOT NULL AND to_warehouse IS NOT NULL
GROUP BY 1, 2, 3"""

PICK_SALE_RECONCILIATION_SQL = """
WITH pk AS (SELECT reference_id AS sale_id, product_id, sum(quantity) AS picked FROM inventory_transactions
            WHERE upper(trim(transaction_type)) = 'PICK' AND reference_id IS NOT NULL AND product_id IS NOT NULL
            GROUP BY 1, 2),
sd AS (SELECT sale_id, product_id, sum(quantity) AS sold FROM sale_items_raw WHERE product_id IS NOT NULL GROUP BY 1, 2),
j AS (SELECT coalesce(pk.sale_id, sd.sale_id) AS sale_id, coalesce(pk.product_id, sd.product_id) AS product_id,
             CAST(coalesce(picked, 0) AS BIGINT) AS p, CAST(coalesce(sold, 0) AS BIGINT) AS s
      FROM pk FULL OUTER JOIN sd ON pk.sale_id = sd.sale_id AND pk.product_id = sd.product_id)
SELECT sale_id, product_id, p AS picked_units, s AS sold_units,
       CASE WHEN p = s THEN 'match' WHEN p < s THEN 'short_pick' ELSE 'over_pick' END AS status
FROM j"""

PRODUCT_PAIR_COOCCURRENCE_SQL = """
WITH b AS (SELECT DISTINCT sale_id, product_id FROM sale_items_raw WHERE product_id IS NOT NULL),
nb AS (SELECT count(DISTINCT sale_id) AS n FROM sale_items_raw),
c AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_count
      FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id GROUP BY 1, 2
      ORDER BY pair_count DESC, product_a, product_b LIMIT 1000)
SELECT p.product_a, p.product_b, p.pair_count, p.pair_count / nb.n AS support,
       p.pair_count * nb.n / (ca.c * cb.c) AS lift
FROM p CROSS JOIN nb JOIN c ca ON ca.product_id = p.product_a JOIN c cb ON cb.product_id = p.product_b"""

CUSTOMER_LAST_PURCHASE_UPDATE_SQL = f"""{_M},
s AS (SELECT customer_id, max(sale_date) AS seen FROM merged_sales WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT customer_id, max(last_purchase_date) AS stored FROM customers GROUP BY 1)
SELECT c.customer_id,
       CASE WHEN c.stored IS NULL THEN s.seen WHEN s.seen IS NULL THEN c.stored ELSE greatest(c.stored, s.seen) END
         AS last_purchase_date
FROM c LEFT JOIN s USING (customer_id)"""

APPROX_DAILY_UNIQUE_CUSTOMERS_EXACT_SQL = f"""{_M}
SELECT sale_date AS day_date, count(DISTINCT customer_id) AS approx_customers FROM merged_sales
WHERE sale_date IS NOT NULL GROUP BY sale_date"""

INVENTORY_STOCKOUT_DAYS_SQL = f"""WITH {_LEGS},
e AS (SELECT max(transaction_date) AS end_date FROM inventory_transactions),
d AS (SELECT product_id, warehouse_id, transaction_date, sum(qty) AS net FROM cl GROUP BY 1, 2, 3),
b AS (SELECT *, sum(net) OVER (PARTITION BY product_id, warehouse_id ORDER BY transaction_date) AS balance,
             lead(transaction_date) OVER (PARTITION BY product_id, warehouse_id ORDER BY transaction_date) AS next_date
      FROM d),
g AS (SELECT product_id, warehouse_id,
             sum(CASE WHEN balance <= 0 AND transaction_date <= e.end_date
                      THEN least(coalesce(next_date, e.end_date + 1), e.end_date + 1) - transaction_date END) AS days,
             min(CASE WHEN balance <= 0 THEN transaction_date END) AS first_stockout_date,
             arg_max(balance, transaction_date) AS balance
      FROM b CROSS JOIN e GROUP BY 1, 2)
SELECT product_id, warehouse_id, CAST(coalesce(days, 0) AS BIGINT) AS stockout_days, first_stockout_date,
       CAST(balance AS BIGINT) AS balance
FROM g WHERE coalesce(days, 0) > 0"""
