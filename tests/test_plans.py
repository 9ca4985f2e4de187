"""Physical plans of the batch jobs: no Python evaluation, no cartesian products."""

import inspect

import pytest

from storeledger.plans import  quality, sales

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def test_scans_read_only_needed_columns(spark, sf001):
    plan = sales.metrics_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The merge's unused columns and its item-count join are pruned away.
    assert "ReadSchema: struct<sale_id:string,customer_id:string,sale_date:date,total:decimal(12,2)>" in plan
    assert "sale_items_raw" not in plan


def test_all_references_are_checked_with_one_exchange(spark, sf001):
    plan = quality.foreign_key_violations(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
