"""Daily storage: the current load per database and day, and figures built on it.

Storage rows arrive as loaded: a database day can be loaded several times
(restated), repeated exactly, or loaded late.  The *current* row of a
``(account_key, database_id, usage_date)`` is the one with the latest
``loaded_at``; among rows loaded at the same instant, the one with the larger
database + failsafe total (a null total counts as smallest).

The current row is picked with a single grouped ``max`` over a struct whose
field order is the priority order, so the pick is one shuffle with map-side
partial aggregation instead of a window sort over the whole table.  Filters on
``usage_date`` written after it are pushed below the aggregate into the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.numeric import GB, round_quotient, wide_sum

STORAGE_KEY = ["account_key", "database_id", "usage_date"]
DB_KEY = ["account_key", "database_name"]


def storage_total(df: DataFrame = None):
    """Database + failsafe bytes of a row; null if either is null."""
    return F.col("average_database_bytes") + F.col("average_failsafe_bytes")


def current_storage(storage_history: DataFrame) -> DataFrame:
    """One current row per ``(account_key, database_id, usage_date)``, all columns."""
    pick = F.max(
        F.struct(
            F.col("loaded_at").alias("loaded_at"),
            storage_total().alias("total"),
            F.col("average_database_bytes").alias("average_database_bytes"),
            F.col("average_failsafe_bytes").alias("average_failsafe_bytes"),
            F.col("database_name").alias("database_name"),
        )
    ).alias("pick")
    return storage_history.groupBy(*STORAGE_KEY).agg(pick).select(
        "account_key",
        "database_id",
        F.col("pick.database_name").alias("database_name"),
        "usage_date",
        F.col("pick.average_database_bytes").alias("average_database_bytes"),
        F.col("pick.average_failsafe_bytes").alias("average_failsafe_bytes"),
        F.col("pick.loaded_at").alias("loaded_at"),
    )


def snapshot_storage(current: DataFrame, as_of: date, unit_bytes: int = GB) -> DataFrame:
    """Compressed GB per database name on ``as_of`` (ids sharing a name add up)."""
    return (
        current.where(F.col("usage_date") == F.lit(as_of))
        .groupBy(*DB_KEY)
        .agg(wide_sum(storage_total()).alias("bytes"))
        .select(*DB_KEY, F.lit(as_of).alias("report_date"), round_quotient(F.col("bytes"), unit_bytes).alias("compressed_gb"))
    )


def period_storage(current: DataFrame, start: date, end: date, unit_bytes: int = GB) -> DataFrame:
    """Average daily compressed GB over an inclusive period; missing days count as zero."""
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError("period ends before it starts")
    return (
        current.where(F.col("usage_date").between(F.lit(start), F.lit(end)))
        .groupBy(*DB_KEY)
        .agg(wide_sum(storage_total()).alias("bytes"))
        .select(*DB_KEY, round_quotient(F.col("bytes"), unit_bytes * days).alias("avg_daily_storage_gb"))
    )


def daily_storage(current: DataFrame, unit_bytes: int = GB) -> DataFrame:
    """GB per database name and day: database, failsafe and their total."""
    return (
        current.groupBy(*DB_KEY, "usage_date")
        .agg(
            wide_sum("average_database_bytes").alias("db"),
            wide_sum("average_failsafe_bytes").alias("fs"),
            wide_sum(storage_total()).alias("total"),
        )
        .select(
            *DB_KEY,
            "usage_date",
            round_quotient(F.col("db"), unit_bytes).alias("database_gb"),
            round_quotient(F.col("fs"), unit_bytes).alias("failsafe_gb"),
            round_quotient(F.col("total"), unit_bytes).alias("total_gb"),
        )
    )


def daily_storage_bytes(current: DataFrame) -> DataFrame:
    """Exact database + failsafe bytes per database name and day (null when none adds).

    The daily rollup that period figures for many periods are built from.
    """
    return current.groupBy(*DB_KEY, "usage_date").agg(wide_sum(storage_total()).alias("bytes"))


def usage_span(storage_history: DataFrame) -> tuple[date, date]:
    """First and last usage day in the storage feed (one small aggregate)."""
    row = storage_history.agg(F.min("usage_date").alias("lo"), F.max("usage_date").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("storage history is empty")
    return row["lo"], row["hi"]
