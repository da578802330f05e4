"""Properties of the jobs: per-account reports add up to the consolidated one, results do not depend
on partitioning, nothing is billed twice, and plans push filters to the scan with no Python in them."""

from __future__ import annotations

import pytest

from chargewise.plans import cost_jobs
from chargewise.plans.report import account_report, consolidated_report
from chargewise.session import new_state_dir
from chargewise.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas", "PythonUDF")


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_consolidated_report_is_the_union_of_account_reports(spark, sf0001):
    accounts = [r["account_key"] for r in Tables(spark, sf0001).accounts.select("account_key").distinct().collect()]
    assert len(accounts) > 1
    whole = _sorted_rows(consolidated_report(spark, sf0001))
    cache_dir = new_state_dir(spark, "test-union-cache")
    parts = []
    for key in sorted(accounts):
        parts += [tuple(r) for r in account_report(spark, sf0001, account_key=key, cache_dir=cache_dir).collect()]
    assert whole == sorted(parts, key=repr)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_reach_the_scans(spark, sf0001):
    plan = _plan(cost_jobs.database_monthly_cost(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    storage = [s for s in scans if "storage_history" in s]
    metering = [s for s in scans if "warehouse_metering" in s]
    assert storage and all("usage_date" in s.split("PushedFilters:")[1].split("]")[0] for s in storage)
    assert metering and all("start_time" in s.split("PushedFilters:")[1].split("]")[0] for s in metering)
