"""Quality checks on small built tables with one planted fault per rule."""

import datetime as dt
from decimal import Decimal
from storeledger.plans.quality import sale_total_reconciliation


def _tables(spark):
    products = spark.createDataFrame(
        [("P1", "Lamp", 1001, Decimal("10.00"), "S1", "W1"), ("P2", "Desk", 1001, Decimal("123456789.10"), "S1", "W1")],
        "product_id string, name string, dept_id int, price decimal(12,2), supplier_id string, warehouse_id string",
    )
    departments = spark.createDataFrame([(1001, "Home")], "dept_id int, name string")
    warehouses = spark.createDataFrame([("W1", "ABC", "E1")], "warehouse_id string, state string, manager_id string")
    suppliers = spark.createDataFrame([("S1", "Acme")], "supplier_id string, name string")
    employees = spark.createDataFrame([("E1", 1001, None), ("E2", 1001, "E9")], "employee_id string, dept_id int, reports_to string")
    tx = spark.createDataFrame(
        [("T1", "P1", dt.date(2024, 1, 1), "10:00:00", "PICK", 1, "W1", None, "E1"),
         ("T2", "P404", dt.date(2024, 1, 1), "25:00:00", "PICK", 1, "W1", None, "E1")],
        "transaction_id string, product_id string, transaction_date date, transaction_time string, transaction_type string, "
        "quantity int, from_warehouse string, to_warehouse string, employee_id string",
    )
    return {"products": products, "departments": departments, "warehouses": warehouses, "suppliers": suppliers,
            "employees": employees, "inventory_transactions": tx}


def test_a_wrong_tax_is_found_when_the_total_is_right(spark, tmp_path):
    sales = [("right", "8.25", "108.25"), ("tax", "8.20", "108.25"), ("total", "8.25", "108.20"), ("no_tax", None, "108.25")]
    columns = "sale_id string, customer_id string, employee_id string, sale_date date, sale_time string, dept_id int, subtotal decimal(12,2), "
    columns += "tax decimal(12,2), total decimal(12,2), payment_method string, store_id string, register_id string, items_count int"
    money = lambda x: None if x is None else Decimal(x)
    rows = [(s, None, None, dt.date(2024, 1, 1), "10:00:00", 1001, Decimal(100), money(tax), money(total), None, None, None, None) for s, tax, total in sales]
    lines = [(s, "P1", 1, Decimal(100), None, Decimal(100)) for s, _, _ in sales]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "sales_raw.parquet"))
    items = "sale_id string, product_id string, quantity int, unit_price decimal(12,2), discount_percent decimal(5,2), item_total decimal(12,2)"
    spark.createDataFrame(lines, items).write.parquet(str(tmp_path / "sale_items_raw.parquet"))
    got = {(r.sale_id, r.status) for r in sale_total_reconciliation(spark, str(tmp_path)).collect()}
    assert got == {(s, "total_mismatch") for s in ("tax", "total", "no_tax")}
