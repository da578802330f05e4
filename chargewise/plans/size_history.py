"""Uncompressed size of databases over time, from logged size measurements of their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.functions.numeric import GB, half_up_sql, round_quotient
from chargewise.operators.sizing import distinct_locations, location_sizes
from chargewise.operators.storage import current_storage, daily_storage
from chargewise.plans.common import inputs
from chargewise.plans.storage_jobs import DAILY_STORAGE_GB_SQL
from chargewise.schemas import SIZE_LOG
from chargewise.session import new_state_dir
from chargewise.sources.ratio_cache import path_exists
from chargewise.sources.tables import Tables

DB_KEY = ["account_key", "database_name"]


def size_spells(size_log: DataFrame) -> DataFrame:
    """Each location's logged size in bytes with the days it holds: ``from_day`` up to, not including, ``to_day``.

    The last successful measurement of a day counts; of several at one time, the largest.
    """
    measured = F.col("total_rows").isNotNull() & F.col("sample_rows").isNotNull() & F.col("sample_chars").isNotNull()
    estimate = round_quotient(
        F.col("sample_chars").cast("decimal(38,0)") * F.col("total_rows"),
        F.greatest("sample_rows", F.lit(1)),
        places=0,
        precision=38,
    )
    size = F.when(F.col("sample_rows") == 0, F.lit(0).cast("decimal(38,0)")).otherwise(estimate)
    daily = (
        size_log.where(measured)
        .groupBy("location", F.to_date("measured_at").alias("from_day"))
        .agg(F.max(F.struct("measured_at", size.alias("bytes"))).alias("last"))
    )
    next_day = F.lead("from_day").over(Window.partitionBy("location").orderBy("from_day"))
    return daily.select("location", "from_day", next_day.alias("to_day"), F.col("last.bytes").alias("bytes"))


def uncompressed_by_day(days: DataFrame, table_catalog: DataFrame, size_log: DataFrame) -> DataFrame:
    """Number of tables and their summed size for each database day in ``days`` (``DB_KEY``, ``usage_date``).

    Tables and sizes enter as changes on the day they take effect, summed per
    database and day before a running total, so no table is repeated for every day.
    The total is null while a table has no size yet.
    """
    tables = (
        table_catalog.where(~F.col("table_schema").eqNullSafe("INFORMATION_SCHEMA"))
        .groupBy("account_key", F.col("table_catalog").alias("database_name"), "location", F.to_date("created").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("day").isNotNull())
    )
    spells = tables.join(size_spells(size_log), "location").where(F.col("to_day").isNull() | (F.col("to_day") > F.col("day")))
    size = F.col("bytes") * F.col("n")
    begins = spells.select(*DB_KEY, F.greatest("day", "from_day").alias("day"), F.col("n").alias("sized"), size.alias("bytes"))
    ends = spells.where(F.col("to_day").isNotNull()).select(
        *DB_KEY, F.col("to_day").alias("day"), (-F.col("n")).alias("sized"), (-size).alias("bytes")
    )
    changes = (
        begins.unionByName(ends)
        .unionByName(tables.select(*DB_KEY, "day", F.col("n").alias("tables")), allowMissingColumns=True)
        .unionByName(days.select(*DB_KEY, F.col("usage_date").alias("day"), F.lit(True).alias("wanted")), allowMissingColumns=True)
        .groupBy(*DB_KEY, "day")
        .agg(F.sum("tables").alias("tables"), F.sum("sized").alias("sized"), F.sum("bytes").alias("bytes"), F.max("wanted").alias("wanted"))
    )
    so_far = Window.partitionBy(*DB_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(
        *DB_KEY,
        F.col("day").alias("usage_date"),
        "wanted",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("tables", "sized", "bytes")],
    )
    return totals.where("wanted").select(
        *DB_KEY, "usage_date", "tables", F.when(F.col("sized") == F.col("tables"), F.col("bytes")).alias("bytes")
    )


def database_size_days(tables: Tables, size_log: DataFrame) -> DataFrame:
    """Each database's listed tables, uncompressed and compressed GB per usage day."""
    compressed = daily_storage(current_storage(tables.storage_history))
    history = uncompressed_by_day(compressed, tables.table_catalog, size_log).join(
        compressed.select(*DB_KEY, "usage_date", F.col("total_gb").alias("compressed_gb")), [*DB_KEY, "usage_date"]
    )
    return history.select(*DB_KEY, "usage_date", "tables", round_quotient(F.col("bytes"), GB).alias("uncompressed_gb"), "compressed_gb")


def table_size_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each database's uncompressed and compressed GB per usage day.

    Then measures every location of the catalog and appends the result to the log
    below ``state_dir``, which later runs read together with the ``size_log`` table;
    a location that can't be read is logged with its error.
    """
    t = inputs(spark, data_dir)
    state_dir = state_dir or new_state_dir(spark, "table_size_history")
    own_log = f"{state_dir}/size_log"
    log = t.size_log
    if path_exists(spark, own_log):
        log = log.unionByName(spark.read.schema(SIZE_LOG).parquet(own_log))
    history = database_size_days(t, log)
    present = location_sizes(spark, data_dir, distinct_locations(t.table_catalog))
    present.withColumn("measured_at", F.current_timestamp().cast("timestamp_ntz")).select(
        *[f.name for f in SIZE_LOG.fields]
    ).write.mode("append").parquet(own_log)
    return history


# Reference SQL (DuckDB): every table's latest size looked up for every usage day.

TABLE_SIZE_HISTORY_SQL = f"""WITH d AS ({DAILY_STORAGE_GB_SQL}),
tables AS (
  SELECT d.account_key, d.database_name, d.usage_date, t.location
  FROM d JOIN table_catalog t ON t.account_key = d.account_key AND t.table_catalog = d.database_name
   AND t.created < d.usage_date + 1 AND t.table_schema <> 'INFORMATION_SCHEMA'
),
log AS (
  SELECT location, measured_at,
         max(CASE WHEN sample_rows = 0 THEN 0
                  ELSE (CAST(sample_chars AS HUGEINT) * total_rows * 2 + sample_rows) // (2 * sample_rows) END) AS bytes
  FROM size_log WHERE total_rows IS NOT NULL AND sample_rows IS NOT NULL AND sample_chars IS NOT NULL
  GROUP BY ALL
),
sizes AS (
  SELECT k.location, k.usage_date, arg_max(log.bytes, log.measured_at) AS bytes
  FROM (SELECT DISTINCT location, usage_date FROM tables) k JOIN log
    ON log.location = k.location AND log.measured_at < k.usage_date + 1
  GROUP BY ALL
),
per_day AS (
  SELECT account_key, database_name, usage_date, count(*) AS tables,
         CASE WHEN count(bytes) = count(*) THEN sum(bytes) END AS bytes
  FROM tables LEFT JOIN sizes USING (location, usage_date) GROUP BY ALL
)
SELECT d.account_key, d.database_name, d.usage_date, coalesce(p.tables, 0) AS tables,
       CASE WHEN p.tables IS NULL THEN 0 ELSE {half_up_sql('p.bytes', str(GB))} END AS uncompressed_gb,
       d.total_gb AS compressed_gb
FROM d LEFT JOIN per_day p USING (account_key, database_name, usage_date)"""
