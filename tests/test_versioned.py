"""Month-split versioned tables: merges rewrite only touched months and replays change nothing."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from chargewise.operators.storage import current_storage
from chargewise.schemas import STORAGE_HISTORY
from chargewise.session import new_state_dir
from chargewise.sources.versioned import MonthlyVersionedTable


def _rows(spark, rows):
    return spark.createDataFrame(rows, STORAGE_HISTORY)


def test_merge_rewrites_only_touched_months_and_replays_are_skipped(spark):
    table = MonthlyVersionedTable(spark, new_state_dir(spark, "test-monthly"), STORAGE_HISTORY, "usage_date")
    first = [
        ("A", 1, "DB", date(2024, 1, 5), 10, 1, datetime(2024, 1, 6)),
        ("A", 1, "DB", date(2024, 2, 5), 20, 1, datetime(2024, 2, 6)),
        ("A", 2, "OTHER", None, 5, 0, datetime(2024, 2, 6)),  # no usage day: kept in a month of its own
    ]
    table.merge(_rows(spark, first), current_storage, 0)
    assert table.months() == ["2024-01", "2024-02", "none"]
    january = table._table("2024-01").current_version()

    restated = [("A", 1, "DB", date(2024, 2, 5), 25, 1, datetime(2024, 3, 1))]  # a later load of a February day
    table.merge(_rows(spark, restated), current_storage, 1)
    assert table._table("2024-01").current_version() == january
    february = table._table("2024-02").current_version()

    table.merge(_rows(spark, restated), current_storage, 1)  # replay of batch 1
    assert table._table("2024-02").current_version() == february

    got = sorted(tuple(r) for r in table.read().collect())
    expected = sorted(tuple(r) for r in current_storage(_rows(spark, first + restated)).select(*[f.name for f in STORAGE_HISTORY.fields]).collect())
    assert got == expected
    assert ("A", 1, "DB", date(2024, 2, 5), 25, 1, datetime(2024, 3, 1)) in got


METERED = [
    ("A", 1, "W", datetime(2024, month, 3, hour), datetime(2024, month, 3, hour + 1), Decimal(month), Decimal(0), datetime(2024, 5, load))
    for month in (1, 2, 3)
    for hour, load in ((1, 1), (2, 2), (3, 3))
]


def _totals(frame):
    return sorted((r["day"].month, r["credits"]) for r in frame.collect())
