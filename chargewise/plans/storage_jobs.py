"""Jobs over the daily storage feed: snapshots, averages, daily series and audits."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.operators.metering import ntz_midnight
from chargewise.operators.storage import (
    current_storage,
    daily_storage,
    period_storage,
    snapshot_storage,
    storage_total,
)
from chargewise.functions.numeric import GB, half_up_sql
from chargewise.plans.common import inputs, params_for
from chargewise.plans.sql_parts import (
    CURRENT_STORAGE_SQL,
    DEFAULT_PARAMS_SQL,
    PERIOD_AVERAGE_SQL,
    SNAPSHOT_SQL,
)

DB_KEY = ["account_key", "database_name"]


def compressed_storage_snapshot(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Compressed GB per account and database name on the as-of day."""
    t = inputs(spark, data_dir)
    p = params_for(t, as_of)
    return snapshot_storage(current_storage(t.storage_history), p.as_of, p.unit_bytes)


def avg_daily_storage(
    spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Average daily compressed GB per database over a period; days without rows count as zero."""
    t = inputs(spark, data_dir)
    p = params_for(t, None, start, end)
    return period_storage(current_storage(t.storage_history), p.start, p.end, p.unit_bytes)


def daily_storage_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database, failsafe and total GB per database name and day, for charting."""
    return daily_storage(current_storage(inputs(spark, data_dir).storage_history))


def storage_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of total GB per database, with a seven-row average change.

    The window is partitioned by database: one partition holds one database's
    days, never a whole account.
    """
    daily = daily_storage(current_storage(inputs(spark, data_dir).storage_history)).where(F.col("total_gb").isNotNull())
    by_day = Window.partitionBy(*DB_KEY).orderBy("usage_date")
    change = daily.select(
        *DB_KEY,
        "usage_date",
        "total_gb",
        F.lag("usage_date").over(by_day).alias("prev_date"),
        (F.col("total_gb") - F.lag("total_gb").over(by_day)).cast("decimal(18,2)").alias("change_gb"),
    )
    last7 = by_day.rowsBetween(-6, 0)
    return change.withColumn("avg7_change_gb", F.avg(F.col("change_gb").cast("double")).over(last7))


def storage_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing from each database id's storage history between its first and last row."""
    sh = inputs(spark, data_dir).storage_history
    days = sh.groupBy("account_key", "database_id", "usage_date").agg(F.min("database_name").alias("name"))
    by_day = Window.partitionBy("account_key", "database_id").orderBy("usage_date")
    whole_id = Window.partitionBy("account_key", "database_id")
    gaps = (
        days.select(
            "account_key",
            "database_id",
            F.min("name").over(whole_id).alias("database_name"),
            F.lag("usage_date").over(by_day).alias("prev"),
            "usage_date",
        )
        .where(F.datediff("usage_date", "prev") > 1)
    )
    return gaps.select(
        "account_key",
        "database_id",
        "database_name",
        F.explode(F.sequence(F.date_add("prev", 1), F.date_sub("usage_date", 1))).alias("missing_date"),
    )


def storage_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database days loaded more than once with different figures, and the change."""
    sh = inputs(spark, data_dir).storage_history.distinct()
    total = storage_total()
    first = F.min(F.struct(F.col("loaded_at"), total.isNull().alias("n"), (-total).alias("neg"), total.alias("t"))).alias("first")
    last = F.max(F.struct(F.col("loaded_at"), total.alias("t"))).alias("last")
    grouped = sh.groupBy("account_key", "database_id", "usage_date").agg(
        F.count(F.lit(1)).alias("versions"), first, last
    )
    return grouped.where(F.col("versions") >= 2).select(
        "account_key",
        "database_id",
        "usage_date",
        "versions",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        F.col("first.t").alias("first_bytes"),
        F.col("last.t").alias("last_bytes"),
        (F.col("last.t") - F.col("first.t")).alias("delta_bytes"),
    )


def dropped_database_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage still charged after a database was dropped, and whether the name was re-created."""
    t = inputs(spark, data_dir)
    catalog = t.database_catalog.select("account_key", "database_id", "database_name", "created", "deleted").distinct()
    dropped = catalog.where(F.col("deleted").isNotNull())
    cur = current_storage(t.storage_history)
    after = cur.join(dropped.select("account_key", "database_id", "deleted"), ["account_key", "database_id"]).where(
        F.col("usage_date") > F.to_date("deleted")
    )
    per_id = after.groupBy("account_key", "database_id").agg(
        F.count(F.lit(1)).alias("days_after_drop"), F.sum(storage_total()).alias("bytes_after_drop")
    )
    later = (
        dropped.alias("d")
        .join(catalog.alias("c"), (F.col("d.account_key") == F.col("c.account_key")) & (F.col("d.database_name") == F.col("c.database_name")))
        .where((F.col("c.database_id") != F.col("d.database_id")) & (F.col("c.created") > F.col("d.created")))
        .select(F.col("d.database_id").alias("database_id"))
        .distinct()
        .withColumn("recreated", F.lit(True))
    )
    return (
        per_id.join(dropped.select("account_key", "database_id", "database_name"), ["account_key", "database_id"])
        .join(later, "database_id", "left")
        .select(
            "account_key",
            "database_id",
            "database_name",
            "days_after_drop",
            "bytes_after_drop",
            F.coalesce(F.col("recreated"), F.lit(False)).alias("recreated"),
        )
    )


def catalog_storage_mismatch(
    spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Storage with no catalog entry, and catalog databases live all period with no storage."""
    t = inputs(spark, data_dir)
    p = params_for(t, None, start, end)
    in_period = t.storage_history.where(F.col("usage_date").between(F.lit(p.start), F.lit(p.end)))
    catalog = t.database_catalog.select("account_key", "database_id", "database_name", "created", "deleted").distinct()
    orphan = (
        in_period.groupBy("account_key", "database_id")
        .agg(F.min("database_name").alias("database_name"))
        .join(catalog.select("database_id"), "database_id", "left_anti")
        .select(F.lit("storage_not_in_catalog").alias("kind"), "account_key", "database_id", "database_name")
    )
    live = catalog.where(
        (F.col("created") < ntz_midnight(p.start))
        & (F.col("deleted").isNull() | (F.col("deleted") >= ntz_midnight(p.end + timedelta(days=1))))
    )
    silent = live.join(in_period.select("database_id"), "database_id", "left_anti").select(
        F.lit("catalog_without_storage").alias("kind"), "account_key", "database_id", "database_name"
    )
    return orphan.unionByName(silent)


def storage_growth_forecast(spark: SparkSession, data_dir: str, as_of: date | None = None, horizon_days: int = 30) -> DataFrame:
    """Straight-line fit of total GB over the last 60 days, projected ``horizon_days`` ahead.

    The fit is computed from grouped moments (covariance and variances), so
    it is one aggregate with partial sums, not a per-database Python fit.
    """
    t = inputs(spark, data_dir)
    p = params_for(t, as_of)
    points = (
        daily_storage(current_storage(t.storage_history))
        .where(F.col("total_gb").isNotNull())
        .where((F.col("usage_date") > F.lit(p.as_of - timedelta(days=60))) & (F.col("usage_date") <= F.lit(p.as_of)))
        .select(*DB_KEY, F.datediff("usage_date", F.lit(p.as_of)).cast("double").alias("x"), F.col("total_gb").cast("double").alias("y"))
    )
    fit = points.groupBy(*DB_KEY).agg(
        F.count(F.lit(1)).alias("points"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    slope = F.col("cxy") / F.col("vx")
    intercept = F.col("my") - slope * F.col("mx")
    return fit.where(F.col("points") >= 7).select(
        *DB_KEY,
        "points",
        slope.alias("slope_gb_per_day"),
        intercept.alias("intercept_gb"),
        (intercept + slope * F.lit(float(horizon_days))).alias("forecast_gb"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def hours_between(start, end):
    """Hours from ``start`` to ``end`` as double (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)


def load_delay_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p99 and exact max of load delay per feed and day.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a day
    with a huge share of rows is summarised map-side and never gathered in one
    task; its rank error is at most rows / ``accuracy``.
    """
    t = inputs(spark, data_dir)
    storage = t.storage_history.select(
        F.lit("storage").alias("feed"),
        F.col("usage_date").alias("day"),
        hours_between(F.date_add("usage_date", 1).cast("timestamp_ntz"), F.col("loaded_at")).alias("delay"),
    )
    metering = t.warehouse_metering.select(
        F.lit("metering").alias("feed"),
        F.to_date("start_time").alias("day"),
        hours_between(F.col("end_time"), F.col("loaded_at")).alias("delay"),
    )
    both = storage.unionByName(metering)
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return both.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("delay").alias("max_hours")
    ).select("feed", "day", "rows", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p99_hours"), "max_hours")




# Reference SQL (DuckDB) restating each job's result with the default parameters.

COMPRESSED_STORAGE_SNAPSHOT_SQL = f"""WITH {DEFAULT_PARAMS_SQL}, {CURRENT_STORAGE_SQL}, {SNAPSHOT_SQL}
SELECT account_key, database_name, report_date, compressed_gb FROM snap"""

AVG_DAILY_STORAGE_SQL = f"""WITH {DEFAULT_PARAMS_SQL}, {CURRENT_STORAGE_SQL}, {PERIOD_AVERAGE_SQL}
SELECT account_key, database_name, avg_daily_storage_gb FROM avg_storage"""

DAILY_STORAGE_GB_SQL = f"""WITH {CURRENT_STORAGE_SQL}
SELECT account_key, database_name, usage_date,
       {half_up_sql('sum(average_database_bytes)', str(GB))} AS database_gb,
       {half_up_sql('sum(average_failsafe_bytes)', str(GB))} AS failsafe_gb,
       {half_up_sql('sum(average_database_bytes + average_failsafe_bytes)', str(GB))} AS total_gb
FROM cur GROUP BY account_key, database_name, usage_date"""

STORAGE_DAILY_GROWTH_SQL = f"""WITH d AS ({DAILY_STORAGE_GB_SQL}),
g AS (
  SELECT account_key, database_name, usage_date, total_gb,
         lag(usage_date) OVER w AS prev_date,
         CAST(total_gb - lag(total_gb) OVER w AS DECIMAL(18,2)) AS change_gb
  FROM d WHERE total_gb IS NOT NULL
  WINDOW w AS (PARTITION BY account_key, database_name ORDER BY usage_date)
)
SELECT *, avg(CAST(change_gb AS DOUBLE)) OVER (
  PARTITION BY account_key, database_name ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg7_change_gb
FROM g"""

STORAGE_GAP_DAYS_SQL = """WITH days AS (
  SELECT DISTINCT account_key, database_id, usage_date,
         min(database_name) OVER (PARTITION BY account_key, database_id) AS database_name
  FROM storage_history
), g AS (
  SELECT *, lag(usage_date) OVER (PARTITION BY account_key, database_id ORDER BY usage_date) AS prev FROM days
)
SELECT account_key, database_id, database_name,
       CAST(unnest(generate_series(CAST(prev + 1 AS TIMESTAMP), CAST(usage_date - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS missing_date
FROM g WHERE usage_date - prev > 1"""

STORAGE_RESTATEMENT_AUDIT_SQL = """WITH d AS (
  SELECT DISTINCT * FROM storage_history
), t AS (
  SELECT *, average_database_bytes + average_failsafe_bytes AS bytes FROM d
), w AS (
  SELECT account_key, database_id, usage_date,
         count(*) OVER k AS versions,
         min(loaded_at) OVER k AS first_loaded_at,
         max(loaded_at) OVER k AS last_loaded_at,
         first_value(bytes) OVER (PARTITION BY account_key, database_id, usage_date ORDER BY loaded_at ASC, bytes DESC NULLS LAST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_bytes,
         first_value(bytes) OVER (PARTITION BY account_key, database_id, usage_date ORDER BY loaded_at DESC, bytes DESC NULLS LAST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_bytes
  FROM t
  WINDOW k AS (PARTITION BY account_key, database_id, usage_date)
)
SELECT DISTINCT account_key, database_id, usage_date, versions, first_loaded_at, last_loaded_at,
       first_bytes, last_bytes, last_bytes - first_bytes AS delta_bytes
FROM w WHERE versions >= 2"""

DROPPED_DATABASE_STORAGE_SQL = f"""WITH {CURRENT_STORAGE_SQL},
cat AS (SELECT DISTINCT account_key, database_id, database_name, created, deleted FROM database_catalog),
dropped AS (SELECT * FROM cat WHERE deleted IS NOT NULL),
after AS (
  SELECT d.account_key, d.database_id, d.database_name, d.created,
         count(*) AS days_after_drop,
         sum(c.average_database_bytes + c.average_failsafe_bytes) AS bytes_after_drop
  FROM dropped d JOIN cur c
    ON c.account_key = d.account_key AND c.database_id = d.database_id AND c.usage_date > CAST(d.deleted AS DATE)
  GROUP BY d.account_key, d.database_id, d.database_name, d.created
)
SELECT a.account_key, a.database_id, a.database_name, a.days_after_drop, a.bytes_after_drop,
       EXISTS (SELECT 1 FROM cat c WHERE c.account_key = a.account_key AND c.database_name = a.database_name
               AND c.database_id <> a.database_id AND c.created > a.created) AS recreated
FROM after a"""

CATALOG_STORAGE_MISMATCH_SQL = f"""WITH {DEFAULT_PARAMS_SQL},
sp AS (SELECT s.* FROM storage_history s, p WHERE s.usage_date BETWEEN p.start_d AND p.end_d),
cat AS (SELECT DISTINCT account_key, database_id, database_name, created, deleted FROM database_catalog)
SELECT 'storage_not_in_catalog' AS kind, account_key, database_id, min(database_name) AS database_name
FROM sp WHERE database_id NOT IN (SELECT database_id FROM cat)
GROUP BY account_key, database_id
UNION ALL
SELECT 'catalog_without_storage', c.account_key, c.database_id, c.database_name
FROM cat c, p
WHERE c.created < CAST(p.start_d AS TIMESTAMP)
  AND (c.deleted IS NULL OR c.deleted >= CAST(p.end_d + 1 AS TIMESTAMP))
  AND c.database_id NOT IN (SELECT database_id FROM sp)"""

STORAGE_GROWTH_FORECAST_SQL = f"""WITH {DEFAULT_PARAMS_SQL}, d AS ({DAILY_STORAGE_GB_SQL}),
pts AS (
  SELECT account_key, database_name, CAST(usage_date - p.as_of AS DOUBLE) AS x, CAST(total_gb AS DOUBLE) AS y
  FROM d, p WHERE total_gb IS NOT NULL AND usage_date > p.as_of - 60 AND usage_date <= p.as_of
), fit AS (
  SELECT account_key, database_name, count(*) AS points,
         covar_pop(y, x) / var_pop(x) AS slope, avg(y) AS my, avg(x) AS mx,
         covar_pop(y, x) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy
  FROM pts GROUP BY account_key, database_name
)
SELECT account_key, database_name, points, slope AS slope_gb_per_day, my - slope * mx AS intercept_gb,
       my - slope * mx + slope * 30 AS forecast_gb,
       CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM fit WHERE points >= 7"""
