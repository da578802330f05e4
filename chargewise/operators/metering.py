"""Metered compute credits: deduplicated intervals and per-warehouse totals.

Exact repeated metering rows (every column equal) are one interval.  The
deduplication hashes on all columns, so a warehouse holding a large share of
the rows (a shared warehouse) is spread across all partitions; only the
already deduplicated rows are then aggregated per warehouse, with map-side
partial sums, so the hot warehouse never lands whole in one task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.functions.numeric import round_money

WAREHOUSE_KEY = ["account_key", "warehouse_name"]


def ntz_midnight(day: date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal (zone independent)."""
    return F.lit(day).cast("timestamp_ntz")


def in_period(start: date, end: date, column: str = "start_time") -> Column:
    """``column`` falls on or after ``start`` 00:00 and before the day after ``end``."""
    return (F.col(column) >= ntz_midnight(start)) & (F.col(column) < ntz_midnight(end + timedelta(days=1)))


def repeats_together(metering: DataFrame) -> DataFrame:
    """The rows dealt by all their columns, so that they can be grouped by them without another shuffle.

    Few rows are repeated: grouping them where they are read would hold nearly all rows
    of a file in memory and save no traffic.
    """
    return metering.repartition(*metering.columns)


def distinct_intervals(metering: DataFrame) -> DataFrame:
    """Metering rows with exact repeats removed."""
    return repeats_together(metering).distinct()


def period_intervals(metering: DataFrame, start: date, end: date) -> DataFrame:
    """Distinct intervals starting inside the inclusive period (filter pushed to the scan)."""
    return distinct_intervals(metering.where(in_period(start, end)))


def credits_per_warehouse(intervals: DataFrame) -> DataFrame:
    """Credits per warehouse name, rounded half up before any pricing.

    Nulls are skipped and negative corrections included; a warehouse whose
    credits are all null gets 0.00.  ``intervals`` counts distinct rows.
    """
    return intervals.groupBy(*WAREHOUSE_KEY).agg(
        F.coalesce(round_money(F.sum("credits_used")), F.lit(0).cast("decimal(18,2)")).alias("credits"),
        F.count(F.lit(1)).alias("intervals"),
    )


def warehouse_credits(metering: DataFrame, start: date, end: date) -> DataFrame:
    return credits_per_warehouse(period_intervals(metering, start, end))


def daily_warehouse_credits(metering: DataFrame) -> DataFrame:
    """Exact credits per warehouse and day of ``start_time`` over distinct rows.

    The rollup that totals for many periods are built from: a period total is
    the exact sum of its days, so a job over many periods scans and
    deduplicates the metering feed once.
    """
    return (
        distinct_intervals(metering)
        .groupBy(*WAREHOUSE_KEY, F.to_date("start_time").alias("day"))
        .agg(F.sum("credits_used").alias("credits"), F.count(F.lit(1)).alias("intervals"))
    )
