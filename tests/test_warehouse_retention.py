"""Warehouses kept, lost and gained between periods, against sets of their ids."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from chargewise.functions.periods import Period
from chargewise.plans.warehouse_retention import WarehouseSketches
from chargewise.schemas import WAREHOUSE_METERING

FIRST = datetime(2024, 1, 1)


def test_any_two_periods_can_be_compared(spark, tmp_path):
    # Made-up use: warehouse i runs from day i / 1000 on for ten days; account B stops in January.
    rows = [(account, i, None, FIRST + timedelta(days=i // 1000 + d), None, None, None, None) for i in range(0, 40_000, 7) for d in (0, 9) for account in "A"]
    rows += [("B", 1, None, FIRST, None, None, None, None), ("B", None, None, FIRST + timedelta(days=40), None, None, None, None)]
    sketches = WarehouseSketches(spark, str(tmp_path / "sketches"))
    for part in (rows[::2], rows[1::2], rows[:100]):
        sketches.add(spark.createDataFrame(part, WAREHOUSE_METERING))
    before, after = Period(date(2024, 1, 1), date(2024, 1, 20)), Period(date(2024, 1, 18), date(2024, 2, 20))
    found = {row.account_key: tuple(row)[1:] for row in sketches.compare(before, after).collect()}
    old, new = ({row[1] for row in rows if row[0] == "A" and period.start <= row[3].date() <= period.end} for period in (before, after))
    assert found["A"] == pytest.approx((len(new), len(new & old), len(old - new), len(new - old)), rel=0.03)
    assert found["B"] == (0, 0, 1, 0)
