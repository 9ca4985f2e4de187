"""Data that must survive a job, and values at the edges of the reports."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from storeledger.operators import analytics as A


def test_forecast_beats_last_week(spark):
    rng, first = random.Random(4), dt.date(2024, 1, 1)
    sales = [(1001, first + dt.timedelta(d), 100.0 + 40 * (d % 7) + rng.gauss(0, 25)) for d in range(280)]
    known, held_out = sales[:252], {day: total for _, day, total in sales[252:]}
    history = spark.createDataFrame(known, "dept_id int, sale_date date, total double")
    history = history.withColumn("total", F.col("total").cast("decimal(12,2)"))
    forecast = {r["forecast_date"]: float(r["forecast_sales"]) for r in A.daily_sales_forecast(history).collect()}
    last_week = {day.weekday(): total for _, day, total in known[-7:]}
    error = sum(abs(forecast[day] - total) for day, total in held_out.items())
    assert error < sum(abs(last_week[day.weekday()] - total) for day, total in held_out.items())
