"""What was known about daily storage at any moment.

Storage has two times: the day of use and the moment at which a row was loaded.
Late and restated loads change the past, so a report made again gives other figures.
Here every load of a database and day is kept with the span during which it was the
latest one.  Storage as known at a moment has the form of the storage feed, so any
report can be made from it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.functions.numeric import GB, wide_sum
from chargewise.operators.storage import STORAGE_KEY, period_storage, storage_total
from chargewise.plans.common import inputs
from chargewise.schemas import STORAGE_HISTORY, STORAGE_VERSIONS
from chargewise.session import new_state_dir
from chargewise.sources.versioned import MonthlyVersionedTable

NAME_KEY = ["account_key", "database_name", "usage_date"]


def _successive(rows: DataFrame) -> DataFrame:
    """One row per load of a database and day, known until the next load of the same."""
    columns = ["average_database_bytes", "average_failsafe_bytes", "database_name"]
    best = F.max(F.struct(storage_total().alias("total"), *columns)).alias("best")
    loads = rows.groupBy(*STORAGE_KEY, "known_from").agg(best).select(*STORAGE_KEY, "known_from", *[f"best.{c}" for c in columns])
    return loads.withColumn("known_to", F.lead("known_from").over(Window.partitionBy(*STORAGE_KEY).orderBy("known_from")))


class StorageVersions:
    """The stored versions of daily storage, in a lasting ``folder``.

    Loads may come in any order and any split, and one that comes twice changes
    nothing.  Only the months of use that a load touches are written again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = MonthlyVersionedTable(spark, folder, STORAGE_VERSIONS, "usage_date")

    def add(self, storage_history: DataFrame) -> None:
        """Take in rows of the storage feed; rows without a load time were never known."""
        rows = storage_history.where(F.col("loaded_at").isNotNull()).withColumnRenamed("loaded_at", "known_from")
        self.table.merge(rows.withColumn("known_to", F.lit(None).cast("timestamp_ntz")), _successive)

    def read(self) -> DataFrame:
        return self.table.read()

    def known_at(self, moment: datetime) -> DataFrame:
        """The current storage rows as they were at ``moment``, in the form of the storage feed."""
        at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
        held = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
        return self.read().where(held).withColumnRenamed("known_from", "loaded_at").select(*STORAGE_HISTORY.fieldNames())

    def average_as_known(self, start: date, end: date, moment: datetime, unit_bytes: int = GB) -> DataFrame:
        """Average daily storage of a period, as a report at ``moment`` gave it."""
        return period_storage(self.known_at(moment), start, end, unit_bytes)


def known_figures(versions: DataFrame) -> DataFrame:
    """Spans during which the bytes of a database name and day stayed the same.

    Databases that share a name add up.  Each version adds its bytes when it
    becomes known and takes them away when the next one replaces it.
    """
    total = storage_total()
    steps = [
        versions.select(*NAME_KEY, F.col(moment).alias("moment"), F.lit(sign).alias("rows"), (total * sign).alias("bytes"), (total.isNotNull().cast("int") * sign).alias("adding"))
        for moment, sign in (("known_from", 1), ("known_to", -1))
    ]
    changes = steps[0].unionByName(steps[1].where(F.col("moment").isNotNull())).groupBy(*NAME_KEY, "moment").agg(
        F.sum("rows").alias("rows"), F.coalesce(wide_sum("bytes"), F.lit(0)).alias("bytes"), F.sum("adding").alias("adding")
    )
    order = Window.partitionBy(*NAME_KEY).orderBy("moment")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figure = F.when(F.sum("adding").over(so_far) > 0, F.sum("bytes").over(so_far).cast("long"))
    state = F.struct((F.sum("rows").over(so_far) > 0).alias("exists"), figure.alias("total_bytes"))
    states = changes.select(*NAME_KEY, "moment", state.alias("state"))
    turns = states.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    spans = turns.select(*NAME_KEY, F.col("moment").alias("known_from"), F.lead("moment").over(order).alias("known_to"), "state")
    return spans.where("state.exists").select(*NAME_KEY, "known_from", "known_to", "state.total_bytes")


def storage_as_known(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Storage of every database and day as it was known at any moment; new loads are added to ``state_dir``."""
    versions = StorageVersions(spark, state_dir or new_state_dir(spark, "storage_as_known"))
    versions.add(inputs(spark, data_dir).storage_history)
    return known_figures(versions.read())


#: The same spans, found by asking at each load time what the latest loads say.
STORAGE_AS_KNOWN_SQL = """WITH loads AS (
  SELECT *, average_database_bytes + average_failsafe_bytes AS bytes,
         row_number() OVER (PARTITION BY account_key, database_id, usage_date, loaded_at
                            ORDER BY average_database_bytes + average_failsafe_bytes DESC NULLS LAST, average_database_bytes DESC NULLS LAST,
                                     average_failsafe_bytes DESC NULLS LAST, database_name DESC NULLS LAST) AS place
  FROM storage_history WHERE loaded_at IS NOT NULL
), v AS (
  SELECT account_key, database_id, database_name, usage_date, bytes, loaded_at,
         lead(loaded_at) OVER (PARTITION BY account_key, database_id, usage_date ORDER BY loaded_at) AS replaced_at
  FROM loads WHERE place = 1
), moments AS (
  SELECT account_key, database_name, usage_date, loaded_at AS moment FROM v
  UNION SELECT account_key, database_name, usage_date, replaced_at FROM v WHERE replaced_at IS NOT NULL
), states AS (
  SELECT m.account_key, m.database_name, m.usage_date, m.moment, count(v.loaded_at) > 0 AS present, CAST(sum(v.bytes) AS BIGINT) AS total_bytes
  FROM moments m LEFT JOIN v ON v.account_key = m.account_key AND v.database_name = m.database_name AND v.usage_date = m.usage_date
    AND v.loaded_at <= m.moment AND (v.replaced_at IS NULL OR v.replaced_at > m.moment)
  GROUP BY m.account_key, m.database_name, m.usage_date, m.moment
), turns AS (
  SELECT *, lag(present) OVER w AS was_present, lag(total_bytes) OVER w AS was_bytes FROM states
  WINDOW w AS (PARTITION BY account_key, database_name, usage_date ORDER BY moment)
), spans AS (
  SELECT account_key, database_name, usage_date, moment AS known_from, present, total_bytes,
         lead(moment) OVER (PARTITION BY account_key, database_name, usage_date ORDER BY moment) AS known_to
  FROM turns WHERE was_present IS NULL OR present <> was_present OR total_bytes IS DISTINCT FROM was_bytes
)
SELECT account_key, database_name, usage_date, known_from, known_to, total_bytes FROM spans WHERE present"""
