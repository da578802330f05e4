"""Sessions of continuous warehouse use, joined from metered intervals.

Intervals are cut at full hours and joined within each warehouse and hour first.  An
hour holds few pieces that lie a pause apart, so the second step, which joins the
hours of a warehouse, sees few rows even for a warehouse with a large share of all
intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chargewise.operators.metering import distinct_intervals

WAREHOUSE = ["account_key", "warehouse_id"]
PAUSE_MINUTES = 10


def _reach(order: WindowSpec) -> Column:
    """The latest end of all rows before."""
    return F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1))


def _joined(rows: DataFrame, keys: list[str], pause: Column) -> DataFrame:
    """Join rows that start less than ``pause`` after the latest end before them; sums go along."""
    order = Window.partitionBy(*keys).orderBy("from", "to")
    starts = F.coalesce(F.col("from") >= F.col("reach") + pause, F.lit(True))
    numbered = rows.withColumn("reach", _reach(order)).withColumn("group", F.sum(starts.cast("int")).over(order))
    return numbered.groupBy(*keys, "group").agg(
        F.min("from").alias("from"), F.max("to").alias("to"), *[F.sum(name).alias(name) for name in ("intervals", "busy", "credits")]
    )


def activity_sessions(metering: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per session of a warehouse, however its name is spelled.

    An interval belongs to the running session if it starts less than the pause after
    the latest end so far.  ``busy_seconds`` counts overlapping intervals once.
    Exact repeated rows count once; intervals without length are left out.
    """
    return sessions_of_distinct(distinct_intervals(metering), pause_minutes)


def sessions_of_distinct(intervals: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """The sessions of :func:`activity_sessions` from rows that are known to be distinct."""
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    hour = F.expr("INTERVAL 1 HOUR")
    rows = intervals.where(F.col("end_time") > F.col("start_time"))
    last = F.date_trunc("hour", F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz")
    hours = F.explode(F.sequence(F.date_trunc("hour", "start_time").cast("timestamp_ntz"), last, hour))
    begins = F.col("start_time") >= F.col("hour")
    pieces = rows.select(*WAREHOUSE, "start_time", "end_time", "credits_used", hours.alias("hour")).select(
        *WAREHOUSE,
        "hour",
        F.greatest("start_time", "hour").alias("from"),
        F.least("end_time", F.col("hour") + hour).alias("to"),
        begins.cast("long").alias("intervals"),
        F.when(begins, F.col("credits_used")).alias("credits"),
    )
    covered = _reach(Window.partitionBy(*WAREHOUSE, "hour").orderBy("from", "to"))
    fresh = F.timestamp_diff("MICROSECOND", F.greatest("from", covered), F.greatest("to", covered))
    by_hour = _joined(pieces.withColumn("busy", fresh), [*WAREHOUSE, "hour"], pause)
    return _joined(by_hour, WAREHOUSE, pause).select(
        *WAREHOUSE,
        F.col("from").alias("session_start"),
        F.col("to").alias("session_end"),
        "intervals",
        F.expr("busy div 1000000").alias("busy_seconds"),
        F.coalesce("credits", F.lit(0)).cast("decimal(38,9)").alias("credits"),
    )
