"""Month closes over several loads, and old reports written as CSV."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from chargewise.functions.numeric import GB
from chargewise.plans.billing import credit_budget_variance, month_close_adjustments, reconcile_legacy_reports
from chargewise.schemas import STORAGE_HISTORY, WAREHOUSE_METERING
from tests.tables import write_tables

ACCOUNTS = [("prod-fra", "A1", "c", datetime(2026, 1, 1))]


def _stored(day, gb, loaded):
    return ("prod-fra", 1, "P_PROD_X", day, gb * GB, 0, loaded)


def _metered(credits, start, loaded, warehouse="P_PROD_SPM_X"):
    return ("prod-fra", 1, warehouse, start, start.replace(minute=30), Decimal(credits), Decimal(0), loaded)


@pytest.fixture
def march(spark, tmp_path):
    """Storage on the first and last day of March, and 10 credits, all loaded in time."""
    return write_tables(
        spark,
        str(tmp_path / "data"),
        {
            "accounts": ACCOUNTS,
            "storage_history": [
                _stored(date(2026, 3, 1), 31, datetime(2026, 3, 2)),
                _stored(date(2026, 3, 31), 31, datetime(2026, 4, 1)),
            ],
            "warehouse_metering": [_metered("10", datetime(2026, 3, 5), datetime(2026, 3, 6))],
        },
    )


def _add(spark, folder, table, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _postings(spark, state):
    folder = f"{state}/postings"
    if not os.path.isdir(folder):
        return []
    from chargewise.plans.billing import POSTINGS
    from chargewise.sources.versioned import MonthlyVersionedTable
    from pyspark.sql.types import StructType

    rows = MonthlyVersionedTable(spark, folder, StructType.fromDDL(POSTINGS), "month").read()
    return sorted(r["amount"] for r in rows.collect())


def test_closed_bill_stays_and_changes_are_posted_once(spark, march, tmp_path):
    state = str(tmp_path / "state")
    (still_open,) = month_close_adjustments(spark, march, state_dir=state).collect()
    assert still_open["billed_cost"] == still_open["final_cost"] == Decimal("35.25")  # 10 * 3.52 + 2 * 0.023
    assert _postings(spark, state) == []

    # A row loaded after the close changes the final cost only.
    _add(spark, march, "warehouse_metering", WAREHOUSE_METERING, [_metered("1", datetime(2026, 3, 7), datetime(2026, 4, 5))])
    for _ in range(2):
        (row,) = month_close_adjustments(spark, march, state_dir=state).collect()
        assert (row["billed_cost"], row["final_cost"], row["adjustment"]) == (Decimal("35.25"), Decimal("38.77"), Decimal("3.52"))
        assert _postings(spark, state) == [Decimal("3.52")]

    # A row that claims an earlier load can't change the stored bill either; only the new difference is posted.
    _add(spark, march, "warehouse_metering", WAREHOUSE_METERING, [_metered("2", datetime(2026, 3, 8), datetime(2026, 3, 9))])
    (row,) = month_close_adjustments(spark, march, state_dir=state).collect()
    assert (row["billed_cost"], row["adjustment"]) == (Decimal("35.25"), Decimal("10.56"))
    assert _postings(spark, state) == [Decimal("3.52"), Decimal("7.04")]


def test_budgets_hold_until_replaced_and_unused_ones_are_listed(spark, tmp_path):
    at = datetime(2026, 1, 1)
    folder = write_tables(
        spark,
        str(tmp_path / "data"),
        {
            "warehouse_metering": [_metered("5", datetime(2026, 3, 5), at), _metered("7", datetime(2026, 5, 5), at, "W2")],
            "credit_budgets": [
                (1, "prod-fra", "P_PROD_SPM_X", date(2026, 1, 1), Decimal("4"), at),
                (2, "prod-fra", "P_PROD_SPM_X", date(2026, 5, 1), None, at),
                (3, "prod-fra", "IDLE", date(2026, 5, 1), Decimal("9"), at),
            ],
        },
    )
    rows = {(r["warehouse_name"], r["month"].month): (r["credits"], r["budget"], r["over_budget"]) for r in credit_budget_variance(spark, folder).collect()}
    assert rows == {
        ("P_PROD_SPM_X", 3): (Decimal("5.00"), Decimal("4.00"), True),
        ("P_PROD_SPM_X", 4): (Decimal("0.00"), Decimal("4.00"), False),
        ("W2", 5): (Decimal("7.00"), None, None),
        ("IDLE", 5): (Decimal("0.00"), Decimal("9.00"), False),
    }


def test_old_reports_are_written_under_the_given_headers(spark, march, tmp_path):
    runs = [(1, datetime(2026, 3, 31), "C", "2026-02-28", "2026-03-31", "True", None)]
    folder = write_tables(spark, str(tmp_path / "runs"), {"accounts": ACCOUNTS, "report_runs": runs, "storage_history": [
        _stored(date(2026, 3, 31), 64, datetime(2026, 4, 1))]})
    state = str(tmp_path / "state")
    (row,) = reconcile_legacy_reports(spark, folder, csv_names={"legacy_cost": "COST"}, state_dir=state).collect()
    assert (row["days"], row["legacy_days"]) == (32, 4)
    assert (row["storage_gb"], row["legacy_storage_gb"]) == (Decimal("2.00"), Decimal("16.00"))
    (run,) = os.listdir(state)
    with open(f"{state}/{run}/csv/run_1.csv") as f:
        assert f.read().splitlines() == [
            "account_key,database_name,legacy_days,legacy_storage_gb,COST",
            "prod-fra,P_PROD_X,4,16.00,0.37",
        ]
