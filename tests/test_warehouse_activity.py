"""Sessions, weekly profiles and ratio levels against direct calculations."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from chargewise.operators.sessions import activity_sessions
from chargewise.plans.ratio_levels import level_starts, ratio_levels
from chargewise.plans.warehouse_activity import seasonal_profile
from chargewise.schemas import WAREHOUSE_METERING

START = datetime(2024, 1, 31, 20)


def made_up_intervals(seed: int = 3) -> list[tuple]:
    """Invented intervals over the turn of a month: some hours long, touching, repeated, without length or credits."""
    draw = random.Random(seed)
    rows = []
    for number in range(220):
        begin = START + timedelta(minutes=draw.randint(0, 3000))
        end = begin + timedelta(minutes=draw.choice([0, 1, 5, 10, 30, 150]))
        credits = draw.choice([None, Decimal("0.1"), Decimal("-0.05")])
        rows.append(("Prod-Ire", number % 3, draw.choice(["A", "a "]), begin, end, credits, None, START))
    return rows + rows[::9]


def expected_sessions(rows: list[tuple]) -> set:
    found = set()
    for warehouse in range(3):
        session = []
        own = sorted({row for row in rows if row[1] == warehouse and row[4] > row[3]}, key=lambda row: (row[3], row[4]))
        for row in [*own, None]:
            if session and (row is None or row[3] >= max(r[4] for r in session) + timedelta(minutes=10)):
                minutes = {r[3] + timedelta(minutes=m) for r in session for m in range(int((r[4] - r[3]).total_seconds() // 60))}
                credits = sum((r[5] or Decimal(0) for r in session), Decimal(0))
                found.add(("Prod-Ire", warehouse, session[0][3], max(r[4] for r in session), len(session), 60 * len(minutes), credits))
                session = []
            session.append(row)
    return found


def test_sessions_match_a_walk_through_the_intervals(spark):
    rows = made_up_intervals()
    got = [tuple(row) for row in activity_sessions(spark.createDataFrame(rows, WAREHOUSE_METERING)).collect()]
    assert len(got) == len(set(got)) > 10 and set(got) == expected_sessions(rows)


def test_profile_is_the_least_squares_fit(spark):
    draw = random.Random(8)
    rows, expected = [], {}
    for name, hours in (("week", 168), ("long", 1000), ("short", 167)):
        used = {hour: draw.random() for hour in range(hours) if hour in (0, hours - 1) or draw.random() < 0.4}
        rows += [("Prod-Ire", name, START + timedelta(hours=hour), credits) for hour, credits in used.items()]
        if hours < 168:
            continue
        design, values = [], []
        for hour in range(hours):
            at = START + timedelta(hours=hour)
            design.append([1, *np.eye(7)[at.weekday()], *np.eye(24)[at.hour]])
            values.append(used.get(hour, 0))
        # Effects that sum to zero, as two more equations that can be met exactly.
        design += [[0, *[1e3] * 7, *[0] * 24], [0, *[0] * 7, *[1e3] * 24]]
        expected[name] = np.linalg.lstsq(np.array(design, dtype=float), np.array([*values, 0, 0]), rcond=None)[0]
    hourly = spark.createDataFrame(rows, "account_key string, warehouse_name string, hour timestamp_ntz, credits double")
    found = {name: {} for name in expected}
    for row in seasonal_profile(hourly).collect():
        found[row.warehouse_name][("base", "weekday", "hour").index(row.part), row.slot] = row.credits
    for name, effects in expected.items():
        assert [value for _, value in sorted(found[name].items())] == pytest.approx(effects.tolist(), abs=1e-9)


def cheapest_cuts(values: list[float], min_days: int, penalty: float) -> list[int]:
    """All ways to cut a short series, the best one first."""
    options = []
    for count in range(len(values) // min_days):
        for cuts in combinations(range(min_days, len(values) - min_days + 1), count):
            edges = [0, *cuts, len(values)]
            if min(b - a for a, b in zip(edges, edges[1:], strict=False)) >= min_days:
                cost = sum(np.var(values[a:b]) * (b - a) + penalty for a, b in zip(edges, edges[1:], strict=False))
                options.append((round(cost, 9), len(edges), edges[:-1]))
    return min(options)[2]


def test_levels_are_the_cheapest_cuts():
    draw = random.Random(6)
    seen = set()
    for _ in range(300):
        values = [draw.choice([0.0, 0.0, 1.0]) for _ in range(draw.randint(6, 14))]
        found = level_starts(np.array(values), min_days=3)
        assert found == cheapest_cuts(values, 3, 0.5)
        seen.add(len(found))
    assert {1, 2, 3} <= seen


def test_ratio_levels(spark):
    first = date(2024, 1, 1)
    # Made-up sizes: one steady database with an odd day, one whose ratio doubles, one seen for few days.
    sizes = [("steady", day, 20.0 if day == 9 else 10.0, 5.0) for day in range(30)]
    sizes += [("moved", day, 10.0 if day < 12 else 40.0, 5.0) for day in range(30)] + [("moved", 30, 0.0, 5.0), ("moved", 31, None, 5.0)]
    sizes += [("new", day, 10.0 * 4**day, 10.0) for day in range(13)]
    rows = [("Prod-Ire", name, first + timedelta(days=day), size, compressed) for name, day, size, compressed in sizes]
    days = spark.createDataFrame(rows, "account_key string, database_name string, usage_date date, uncompressed_gb double, compressed_gb double")
    found = {(row.database_name, row.first_day.day): row for row in ratio_levels(days).collect()}
    assert set(found) == {("steady", 1), ("moved", 1), ("moved", 13), ("new", 1)}
    moved = found["moved", 13]
    assert (moved.last_day, moved.days, moved.ratio, moved.previous_ratio) == (date(2024, 1, 30), 18, pytest.approx(8), pytest.approx(2))
    assert found["steady", 1].previous_ratio is None
