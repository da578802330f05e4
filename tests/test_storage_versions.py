"""Storage as known at any moment equals a replay of the loads up to that moment."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from chargewise.operators.storage import current_storage, daily_storage_bytes, period_storage
from chargewise.plans.storage_versions import StorageVersions, known_figures
from chargewise.schemas import STORAGE_HISTORY

FIRST = datetime(2024, 1, 30)


def made_up_loads(seed: int) -> list[tuple]:
    """Invented loads of few databases: restated, late, repeated, renamed, with missing bytes or load times."""
    draw = random.Random(seed)
    rows = []
    for _ in range(150):
        database = draw.randint(1, 4)
        name = draw.choice(["A_B_C", "A_B_D"]) if database < 3 else "A_B_C"
        loaded = None if draw.random() < 0.03 else FIRST + timedelta(hours=draw.randint(0, 30))
        amount = draw.choice([None, 0, 5, 5, 7, 2**40])
        rows.append(("Prod-Ire", database, name, date(2024, 1, 30) + timedelta(days=draw.randint(0, 3)), amount, draw.choice([1, 1, None]), loaded))
    return rows + rows[:20]


def test_every_moment_equals_a_replay(spark, tmp_path):
    rows = made_up_loads(1)
    versions = StorageVersions(spark, str(tmp_path / "versions"))
    shuffled = random.Random(2).sample(rows, len(rows))
    for part in (shuffled[:60], shuffled[60:100], shuffled[100:], shuffled[:10]):  # some come twice
        versions.add(spark.createDataFrame(part, STORAGE_HISTORY))
    spans = [tuple(row) for row in known_figures(versions.read()).collect()]
    history = spark.createDataFrame(rows, STORAGE_HISTORY)
    for hour in range(-1, 32, 4):
        moment = FIRST + timedelta(hours=hour)
        seen = current_storage(history.where(F.col("loaded_at") <= F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")))
        replay = {tuple(row) for row in daily_storage_bytes(seen).withColumn("bytes", F.col("bytes").cast("long")).collect()}
        assert {(*key, size) for *key, start, end, size in spans if start <= moment and (end is None or moment < end)} == replay
        period = date(2024, 1, 31), date(2024, 2, 1)
        assert set(versions.average_as_known(*period, moment, unit_bytes=1).collect()) == set(period_storage(seen, *period, unit_bytes=1).collect())
    spans.sort(key=lambda span: span[:4])
    for before, after in zip(spans, spans[1:], strict=False):  # no span could be longer
        assert before[:3] != after[:3] or before[4] < after[3] or before[5] != after[5]
