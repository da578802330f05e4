"""When warehouses run: sessions, the last use of databases, and usual hours of the week."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.naming import billed_class_of_warehouse, database_of_warehouse
from chargewise.functions.numeric import round_money
from chargewise.operators.metering import WAREHOUSE_KEY, distinct_intervals, ntz_midnight
from chargewise.operators.sessions import activity_sessions
from chargewise.operators.storage import DB_KEY, current_storage, snapshot_storage
from chargewise.plans.common import inputs, params_for
from chargewise.plans.sql_parts import CURRENT_STORAGE_SQL, DEFAULT_PARAMS_SQL, SNAPSHOT_SQL, warehouse_name_sql

HOURS_OF_WEEK = 168


def warehouse_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each warehouse started, how long it ran and what each session cost."""
    return activity_sessions(inputs(spark, data_dir).warehouse_metering)


def database_last_use(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """When each stored database's warehouses last ran, and what its storage costs a month."""
    tables = inputs(spark, data_dir)
    params = params_for(tables, as_of)
    stored = snapshot_storage(current_storage(tables.storage_history), params.as_of, params.unit_bytes)
    used = tables.warehouse_metering.where(
        (F.col("start_time") < ntz_midnight(params.as_of + timedelta(days=1))) & billed_class_of_warehouse("warehouse_name").isNotNull()
    )
    last = used.groupBy("account_key", database_of_warehouse("warehouse_name").alias("database_name")).agg(
        F.to_date(F.max("start_time")).alias("last_used")
    )
    return stored.join(last, DB_KEY, "left").select(
        *DB_KEY,
        "compressed_gb",
        "last_used",
        F.date_diff(F.lit(params.as_of), "last_used").alias("idle_days"),
        round_money(F.col("compressed_gb") * F.lit(Decimal(params.storage_price) / 1000)).alias("storage_cost"),
    )


def _effects(hours: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Least-squares base, weekday and hour effects from hours and summed credits per hour of the week.

    Each row is a warehouse.  The last weekday and the last hour are minus the sum of
    the others, which leaves 30 unknowns whose equations are solved for all at once.
    """
    slot = np.arange(HOURS_OF_WEEK)
    weekday = np.vstack([np.eye(6), -np.ones(6)])[slot // 24]
    hour = np.vstack([np.eye(23), -np.ones(23)])[slot % 24]
    design = np.hstack([np.ones((HOURS_OF_WEEK, 1)), weekday, hour])
    normal = np.einsum("ws,si,sj->wij", hours, design, design, optimize=True)
    found = np.linalg.solve(normal, (sums @ design)[..., None])[..., 0]
    base, weekdays, hours_of_day = found[:, :1], found[:, 1:7], found[:, 7:]
    return np.hstack([base, weekdays, -weekdays.sum(1, keepdims=True), hours_of_day, -hours_of_day.sum(1, keepdims=True)])


def seasonal_profile(hourly: DataFrame) -> DataFrame:
    """Usual credits of each warehouse by weekday and hour of the day.

    ``hourly`` has the credits of hours with use; all other hours from the first to
    the last count as 0.  Warehouses seen for less than a week are left out.  Spark sums
    the credits per hour of the week, and only these 168 sums of a warehouse are fitted.
    """
    slot = (F.weekday("hour") * 24 + F.hour("hour")).cast("int")
    cells = hourly.groupBy(*WAREHOUSE_KEY, slot.alias("slot")).agg(
        F.sum("credits").cast("double").alias("credits"), F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    weeks = cells.groupBy(*WAREHOUSE_KEY).agg(
        F.min_by("slot", "first").alias("first_slot"),
        (F.timestamp_diff("HOUR", F.min("first"), F.max("last")) + 1).alias("hours"),
        F.collect_list("slot").alias("slots"),
        F.collect_list(F.coalesce("credits", F.lit(0.0))).alias("credits"),
    )
    parts = ["base"] + ["weekday"] * 7 + ["hour"] * 24
    slots = [0, *range(1, 8), *range(24)]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            since_first = (np.arange(HOURS_OF_WEEK) - batch["first_slot"].to_numpy()[:, None]) % HOURS_OF_WEEK
            hours = (batch["hours"].to_numpy()[:, None] - since_first + HOURS_OF_WEEK - 1) // HOURS_OF_WEEK
            sums = np.zeros((len(batch), HOURS_OF_WEEK))
            for row, (places, credits) in enumerate(zip(batch["slots"], batch["credits"], strict=True)):
                sums[row, places] = credits
            fitted = batch[WAREHOUSE_KEY].loc[batch.index.repeat(len(parts))]
            yield fitted.assign(part=parts * len(batch), slot=slots * len(batch), credits=_effects(hours, sums).ravel())

    schema = "account_key string, warehouse_name string, part string, slot int, credits double"
    return weeks.where(F.col("hours") >= HOURS_OF_WEEK).mapInPandas(fit, schema)


def credit_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base, weekday and hour-of-day effects of every warehouse's credits."""
    rows = distinct_intervals(inputs(spark, data_dir).warehouse_metering)
    hour = F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour")
    return seasonal_profile(rows.groupBy(*WAREHOUSE_KEY, hour).agg(F.sum("credits_used").alias("credits")))


# Reference SQL (DuckDB).

WAREHOUSE_ACTIVITY_SESSIONS_SQL = """WITH rows_ AS (
  SELECT DISTINCT * FROM warehouse_metering WHERE end_time > start_time
), r AS (
  SELECT *, max(end_time) OVER (PARTITION BY account_key, warehouse_id ORDER BY start_time, end_time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM
  (SELECT account_key, warehouse_id, start_time, end_time, count(*) AS n, sum(credits_used) AS credits FROM rows_ GROUP BY ALL)
), s AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_time >= reach + INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY account_key, warehouse_id ORDER BY start_time, end_time ROWS UNBOUNDED PRECEDING) AS session
  FROM r
)
SELECT account_key, warehouse_id, min(start_time) AS session_start, max(end_time) AS session_end, CAST(sum(n) AS BIGINT) AS intervals,
       CAST(sum(greatest(0, epoch_us(end_time) - greatest(epoch_us(start_time), coalesce(epoch_us(reach), 0)))) AS BIGINT) // 1000000 AS busy_seconds,
       coalesce(sum(credits), 0) AS credits
FROM s GROUP BY account_key, warehouse_id, session"""

DATABASE_LAST_USE_SQL = f"""WITH {DEFAULT_PARAMS_SQL}, {CURRENT_STORAGE_SQL}, {SNAPSHOT_SQL},
w AS (
  SELECT account_key, warehouse_name, CAST(max(start_time) AS DATE) AS last_used FROM warehouse_metering, p
  WHERE start_time < CAST(p.as_of + 1 AS TIMESTAMP) GROUP BY ALL
), u AS (
  SELECT s.*, greatest(a.last_used, b.last_used) AS last_used
  FROM snap s
  LEFT JOIN w a ON a.account_key = s.account_key AND a.warehouse_name = {warehouse_name_sql('s.database_name', 'SPM')}
  LEFT JOIN w b ON b.account_key = s.account_key AND b.warehouse_name = {warehouse_name_sql('s.database_name', 'INT')}
)
SELECT account_key, database_name, compressed_gb, last_used, CAST(report_date - last_used AS INTEGER) AS idle_days,
       CAST(round(compressed_gb * 0.023, 2) AS DECIMAL(18,2)) AS storage_cost
FROM u"""
