"""How metering rows are dealt to tasks, which decides the memory that one task needs."""

from __future__ import annotations

from datetime import datetime
from chargewise.operators.sessions import activity_sessions, sessions_of_distinct
from chargewise.schemas import WAREHOUSE_METERING
from tests.tables import write_tables


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_distinct_rows_are_not_compared_again(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "data"), {})
    rows = spark.read.schema(WAREHOUSE_METERING).parquet(f"{folder}/warehouse_metering.parquet")
    assert "credits_used_cloud_services" in plan_of(activity_sessions(rows))
    assert "credits_used_cloud_services" not in plan_of(sessions_of_distinct(rows))
