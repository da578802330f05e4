"""Warehouses that stay in use, fall out of use or are new, from small stored sketches.

The warehouses of an account and day are kept as a theta sketch.  Sketches can be
joined, intersected and subtracted, so any two periods can be compared later
without the metering feed.  A sketch is exact up to about ``2 ** PRECISION``
warehouses and a little off beyond.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.periods import Period
from chargewise.plans.common import inputs
from chargewise.schemas import WAREHOUSE_SKETCHES
from chargewise.session import new_state_dir
from chargewise.sources.versioned import MonthlyVersionedTable

#: Binary logarithm of the hashes a sketch keeps; with 2^14 counts are off by less than 2% at most times.
PRECISION = 14


class WarehouseSketches:
    """Sketches of the warehouses used per account and day, in a lasting ``folder``.

    Metering rows may come in any order and more than once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = MonthlyVersionedTable(spark, folder, WAREHOUSE_SKETCHES, "day")

    def add(self, metering: DataFrame) -> None:
        used = metering.where(F.col("warehouse_id").isNotNull() & F.col("start_time").isNotNull())
        days = used.groupBy("account_key", F.to_date("start_time").alias("day"))
        self.table.merge(days.agg(F.theta_sketch_agg("warehouse_id", PRECISION).alias("warehouses")), self._united)

    @staticmethod
    def _united(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("account_key", "day").agg(F.theta_union_agg("warehouses", PRECISION).alias("warehouses"))

    def used(self, *keys: str | Column) -> DataFrame:
        """One sketch per account and ``keys``, which are built from ``day``."""
        return self.table.read().groupBy("account_key", *keys).agg(F.theta_union_agg("warehouses", PRECISION).alias("warehouses"))

    def compare(self, before: Period, after: Period) -> DataFrame:
        """Warehouses of each account kept, lost and gained between any two periods."""
        sides = [self.table.read().where(F.col("day").between(F.lit(period.start), F.lit(period.end))) for period in (before, after)]
        old, new = (side.groupBy("account_key").agg(F.theta_union_agg("warehouses", PRECISION).alias("warehouses")) for side in sides)
        return changes(old, new, ["account_key"])


def changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Compare two sketches per key; a key without one had no warehouses."""
    before, after = F.col("old.warehouses"), F.col("new.warehouses")
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    only = lambda one, other: F.when(other.isNull(), size(one)).otherwise(size(F.theta_difference(one, other)))
    both = old.alias("old").join(new.alias("new"), keys, "full")
    return both.select(
        *keys, size(after).alias("active"), size(F.theta_intersection(before, after)).alias("kept"), only(before, after).alias("lost"), only(after, before).alias("gained")
    )


def warehouses_kept_and_lost(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each account's warehouses per month against the month before: active, kept, lost and gained.

    The first month of the feed has nothing to be compared with and is left out.
    """
    sketches = WarehouseSketches(spark, state_dir or new_state_dir(spark, "warehouse_sketches"))
    sketches.add(inputs(spark, data_dir).warehouse_metering)
    months = sketches.used(F.trunc("day", "month").alias("month"))
    first, last = months.agg(F.min("month"), F.max("month")).first()
    before = months.withColumn("month", F.add_months("month", 1)).where(F.col("month") <= F.lit(last or date.max))
    return changes(before, months.where(F.col("month") > F.lit(first or date.max)), ["account_key", "month"])


#: The same from the metering rows themselves.
WAREHOUSES_KEPT_AND_LOST_SQL = """WITH u AS (
  SELECT DISTINCT account_key, warehouse_id, CAST(date_trunc('month', start_time) AS DATE) AS month FROM warehouse_metering WHERE warehouse_id IS NOT NULL
), b AS (
  SELECT account_key, warehouse_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month FROM u WHERE month < (SELECT max(month) FROM u)
), a AS (SELECT * FROM u WHERE month > (SELECT min(month) FROM u)),
j AS (
  SELECT coalesce(a.account_key, b.account_key) AS account_key, coalesce(a.month, b.month) AS month, a.warehouse_id AS new_id, b.warehouse_id AS old_id
  FROM a FULL JOIN b ON a.account_key = b.account_key AND a.month = b.month AND a.warehouse_id = b.warehouse_id
)
SELECT account_key, month, count(new_id) AS active, count(CASE WHEN old_id = new_id THEN 1 END) AS kept,
       count(CASE WHEN new_id IS NULL THEN 1 END) AS lost, count(CASE WHEN old_id IS NULL THEN 1 END) AS gained
FROM j GROUP BY account_key, month"""
