"""DuckDB statements that state what the catalogue, staff and pricing jobs return."""

PRICE_LINE_ITEMS_SQL = """
WITH lp AS (SELECT product_id, min(price) AS list_price FROM products GROUP BY product_id),
u AS (
  SELECT i.sale_id, i.product_id, i.quantity, i.discount_percent, CAST(lp.list_price AS DECIMAL(12,2)) AS list_price,
         CAST(CASE WHEN i.discount_percent IS NULL THEN lp.list_price
                   ELSE round(lp.list_price * (1 - i.discount_percent), 2) END AS DECIMAL(12,2)) AS unit_price
  FROM sale_items_raw i LEFT JOIN lp USING (product_id))
SELECT sale_id, product_id, quantity, discount_percent, list_price, unit_price,
       CAST(round(unit_price * quantity, 2) AS DECIMAL(14,2)) AS item_total
FROM u
"""

BASKET_TOTALS_SQL = """
WITH s AS (SELECT sale_id, CAST(coalesce(sum(item_total), 0) AS DECIMAL(14,2)) AS subtotal, count(*) AS line_count
           FROM sale_items_raw GROUP BY sale_id)
SELECT sale_id, subtotal, CAST(round(subtotal * 0.0825, 2) AS DECIMAL(14,2)) AS tax,
       CAST(subtotal + round(subtotal * 0.0825, 2) AS DECIMAL(14,2)) AS total, line_count
FROM s
"""

PRODUCT_CODES_SQL = """
WITH p AS (
  SELECT product_id, dept_id,
         CASE WHEN regexp_extract(product_id, '-([0-9]+)$', 1) <> ''
              THEN TRY_CAST(regexp_extract(product_id, '-([0-9]+)$', 1) AS BIGINT) END AS product_number
  FROM products)
SELECT product_id, dept_id, product_number,
       CASE WHEN product_number IS NOT NULL THEN
         CASE dept_id WHEN 1001 THEN 'ELEC' WHEN 1002 THEN 'CLTH' WHEN 1003 THEN 'HOME' WHEN 1004 THEN 'GROC'
                      WHEN 1005 THEN 'BEAU' WHEN 1006 THEN 'SPRT' WHEN 1007 THEN 'TOYS' WHEN 1008 THEN 'AUTO'
                      WHEN 1009 THEN 'BOOK' WHEN 1010 THEN 'JEWL' WHEN 1011 THEN 'FURN' WHEN 1012 THEN 'GRDN'
                      ELSE 'MISC' END
         || '-' || CASE WHEN length(CAST(product_number AS VARCHAR)) >= 6 THEN CAST(product_number AS VARCHAR)
                        ELSE lpad(CAST(product_number AS VARCHAR), 6, '0') END
       END AS code
FROM p
"""

ENTITY_CODES_SQL = """
WITH n AS (
  SELECT sale_id,
         CASE WHEN regexp_full_match(store_id, 'STORE[0-9]+') THEN TRY_CAST(substr(store_id, 6) AS INTEGER) END
           AS store_number,
         CASE WHEN regexp_full_match(register_id, 'REG[0-9]+') THEN TRY_CAST(substr(register_id, 4) AS INTEGER) END
           AS register_number
  FROM sales_raw)
SELECT sale_id, store_number, register_number,
       CASE WHEN store_number IS NOT NULL THEN 'STORE' || lpad(CAST(store_number AS VARCHAR),
            CAST(greatest(2, length(CAST(store_number AS VARCHAR))) AS INTEGER), '0') END AS store_code,
       CASE WHEN register_number IS NOT NULL THEN 'REG' || lpad(CAST(register_number AS VARCHAR),
            CAST(greatest(2, length(CAST(register_number AS VARCHAR))) AS INTEGER), '0') END AS register_code
FROM n
"""

_LEVEL = """CASE WHEN job_title IS NULL THEN NULL
     WHEN lower(trim(job_title)) LIKE '%manager%' OR lower(trim(job_title)) LIKE '%director%' THEN 'manager'
     WHEN lower(trim(job_title)) LIKE '%lead%' THEN 'lead'
     WHEN lower(trim(job_title)) LIKE '%specialist%' OR lower(trim(job_title)) LIKE '%expert%'
       OR lower(trim(job_title)) LIKE '%consultant%' OR lower(trim(job_title)) LIKE '%senior%' THEN 'specialist'
     ELSE 'associate' END"""

JOB_LEVELS_SQL = f"SELECT employee_id, job_title, {_LEVEL} AS job_level FROM employees"

SALARY_BAND_LOOKUP_SQL = f"""
WITH b(job_level, band_min, band_max) AS (VALUES ('entry', 30000, 40000), ('associate', 38000, 50000),
  ('specialist', 45000, 60000), ('lead', 55000, 70000), ('manager', 65000, 95000), ('director', 90000, 130000),
  ('executive', 120000, 200000)),
e AS (SELECT employee_id, {_LEVEL} AS job_level, CAST(salary AS DECIMAL(10,2)) AS salary FROM employees)
SELECT e.employee_id, e.job_level, e.salary, CAST(b.band_min AS DECIMAL(10,2)) AS band_min,
       CAST(b.band_max AS DECIMAL(10,2)) AS band_max, b.band_min <= e.salary AND e.salary <= b.band_max AS in_band
FROM e LEFT JOIN b USING (job_level)
"""

ELIGIBLE_STAFF_SQL = """
SELECT employee_id, dept_id, job_title FROM employees
WHERE is_manager = false AND dept_id IS NOT NULL AND termination_date IS NULL
"""

DEPARTMENT_PRODUCT_POOLS_SQL = """
WITH p AS (SELECT DISTINCT dept_id, product_id FROM products
           WHERE product_id IS NOT NULL AND dept_id IN (SELECT dept_id FROM departments))
SELECT dept_id, product_id,
       CAST(row_number() OVER (PARTITION BY dept_id ORDER BY product_id) - 1 AS BIGINT) AS pool_index,
       CAST(count(*) OVER (PARTITION BY dept_id) AS BIGINT) AS pool_size
FROM p
"""
