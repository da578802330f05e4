"""Requested report runs: validating their settings and running them all.

``scheduled_report_runs`` produces, for every valid run in run order, the
report that run would produce if the runs executed one after another over a
shared, growing ratio cache.  Instead of replaying each run as a separate
report, all runs are one plan:

* storage and metering are rolled up per day once, and each run's period is
  a set of days joined to those rollups (equi-joins on the day);
* a database not in the original cache is measured by the *first* run that
  has it in scope with a snapshot; later runs see that ratio as cached;
* a run reports a database when the original cache or an earlier-or-same
  run's measurement gives it a ratio.

New ratios are then appended in run order and one CSV is written per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.numeric import GB, round_money, round_quotient
from chargewise.functions.periods import (
    day_count,
    legacy_day_count,
    parse_ymd,
    previous_month_end,
    previous_month_start,
    previous_week_start,
)
from chargewise.operators.cost import costs_for_periods
from chargewise.operators.metering import daily_warehouse_credits, in_period
from chargewise.operators.ratios import ratio_from_sizes
from chargewise.operators.scope import listed_tables
from chargewise.operators.sizing import database_sizes, distinct_locations, location_sizes, with_table_bytes
from chargewise.operators.storage import current_storage, daily_storage_bytes
from chargewise.plans.common import inputs
from chargewise.schemas import REPORT_COLUMNS
from chargewise.session import new_run_dir, new_state_dir
from chargewise.sources.ratio_cache import RatioCache, effective_ratios, path_exists
from chargewise.sources.report_csv import CSV_OPTIONS
from chargewise.sources.tables import Tables

DB_KEY = ["account_key", "database_name"]


def resolved_runs(report_runs: DataFrame) -> DataFrame:
    """Validated period, day counts and mode of each requested run, with the reason when invalid."""
    as_of = F.to_date("requested_at")
    mode = F.col("period_mode")
    start = (
        F.when(mode == "W", previous_week_start(as_of))
        .when(mode == "M", previous_month_start(as_of))
        .otherwise(parse_ymd(F.col("date_from")))
    )
    end = (
        F.when(mode == "W", F.date_add(previous_week_start(as_of), 6))
        .when(mode == "M", previous_month_end(as_of))
        .otherwise(parse_ymd(F.col("date_to")))
    )
    flag = F.when(F.col("all_databases") == "True", F.lit(True)).when(F.col("all_databases") == "False", F.lit(False))
    base = report_runs.select(
        "run_id", as_of.alias("as_of"), "period_mode", start.alias("s"), end.alias("e"), flag.alias("all_databases"), "deny_list"
    )
    reason = (
        F.when(F.col("s").isNull() | F.col("e").isNull(), F.lit("date_does_not_parse"))
        .when(F.col("e") < F.col("s"), F.lit("end_before_start"))
        .when(F.col("all_databases").isNull(), F.lit("bad_all_databases"))
    )
    valid = reason.isNull()
    return base.select(
        "run_id",
        "as_of",
        "period_mode",
        F.when(valid, F.col("s")).alias("start_date"),
        F.when(valid, F.col("e")).alias("end_date"),
        F.when(valid, day_count(F.col("s"), F.col("e"))).cast("int").alias("days"),
        F.when(valid, legacy_day_count(F.col("s"), F.col("e"))).cast("int").alias("legacy_days"),
        "all_databases",
        F.when(valid, F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        reason.alias("reason"),
        F.coalesce(F.from_json(F.col("deny_list"), "array<string>"), F.array().cast("array<string>")).alias("deny"),
    )


def resolve_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested run's as-of day, period, day counts, mode flag and validity."""
    return resolved_runs(inputs(spark, data_dir).report_runs).drop("reason", "deny")


def run_rollups(t: Tables, runs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Daily storage bytes and credits over the days that any run needs, stored once and shared by all runs."""
    span = runs.agg(
        F.least(F.min("start"), F.min("as_of")).alias("lo"),
        F.greatest(F.max("end"), F.max("as_of")).alias("hi"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    ).first()
    storage, metering = t.storage_history, t.warehouse_metering
    if span["lo"] is not None:
        storage = storage.where(F.col("usage_date").between(F.lit(span["lo"]), F.lit(span["hi"])))
        metering = metering.where(in_period(span["start"], span["end"]))
    daily_storage_bytes(current_storage(storage)).write.parquet(f"{folder}/daily_bytes")
    daily_warehouse_credits(metering).write.parquet(f"{folder}/daily_credits")
    return t.spark.read.parquet(f"{folder}/daily_bytes"), t.spark.read.parquet(f"{folder}/daily_credits")


def scheduled_report_runs(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, cache_dir: str | None = None
) -> DataFrame:
    """The consolidated report of every valid requested run, in run order, over one growing cache.

    The job can be called again and again: ratios measured by an earlier call stay in
    ``cache_dir`` (by default in the state folder) and aren't measured again.
    """
    t = inputs(spark, data_dir)
    state_dir = state_dir or new_state_dir(spark, "scheduled_report_runs")
    cache = RatioCache(spark, t.ratio_cache, cache_dir or f"{state_dir}/ratio_cache")
    original = cache.rows()
    state_dir = new_run_dir(state_dir)
    resolved = resolved_runs(t.report_runs)
    resolved.where(F.col("status") == "invalid").select("run_id", "reason").write.parquet(f"{state_dir}/rejected_runs")
    runs = resolved.where(F.col("status") == "valid").select(
        "run_id", "as_of", F.col("start_date").alias("start"), F.col("end_date").alias("end"), "all_databases", "deny"
    )
    runs.write.parquet(f"{state_dir}/runs")
    runs = spark.read.parquet(f"{state_dir}/runs")

    daily_bytes, daily_credits = run_rollups(t, runs, state_dir)

    accounts = t.accounts.select("account_key", "account_id")
    catalog_keys = t.database_catalog.select(*DB_KEY).distinct()
    listed_accounts = t.scope_list.select("account_key").distinct()
    snap_accounts = (
        daily_bytes.join(runs.select("run_id", "as_of"), F.col("usage_date") == F.col("as_of"))
        .select("run_id", "account_key")
        .distinct()
        .join(accounts, "account_key", "left_semi")
        .join(runs.select("run_id", "all_databases", "deny"), "run_id")
    )
    in_all = snap_accounts.where(F.col("all_databases")).join(catalog_keys, "account_key").where(
        ~F.array_contains(F.array_compact("deny"), F.col("database_name"))
    )
    in_list = snap_accounts.where(~F.col("all_databases")).join(t.scope_list.select(*DB_KEY).distinct(), "account_key")
    candidates = in_all.select("run_id", *DB_KEY).unionByName(in_list.select("run_id", *DB_KEY)).distinct()
    fresh = candidates.join(original.select(*DB_KEY), DB_KEY, "left_anti")
    fresh.write.parquet(f"{state_dir}/candidates")
    fresh = spark.read.parquet(f"{state_dir}/candidates")

    # Size every database any run may measure, each location once.
    keys = fresh.select(*DB_KEY).distinct().join(catalog_keys, DB_KEY, "left_semi")
    tables = listed_tables(t.table_catalog).join(keys, DB_KEY, "left_semi")
    estimates = with_table_bytes(location_sizes(spark, data_dir, distinct_locations(tables)))
    database_sizes(keys, tables, estimates, GB).write.parquet(f"{state_dir}/database_sizes")
    sizes = spark.read.parquet(f"{state_dir}/database_sizes")

    # Rejects per run: names the catalog does not know, and databases with an unreadable table.
    unlisted = fresh.join(catalog_keys, DB_KEY, "left_anti").withColumn("reason", F.lit("not_in_catalog"))
    unreadable = fresh.join(sizes.where(~F.col("readable")).select(*DB_KEY), DB_KEY, "left_semi").withColumn(
        "reason", F.lit("unreadable_table")
    )
    unlisted.unionByName(unreadable).write.parquet(f"{state_dir}/rejected_databases")

    # Each readable database is measured by the first run that reaches it.
    first = (
        fresh.join(sizes.where(F.col("readable")).select(*DB_KEY), DB_KEY, "left_semi")
        .groupBy(*DB_KEY)
        .agg(F.min("run_id").alias("first_run"))
        .join(runs.select(F.col("run_id").alias("first_run"), "as_of"), "first_run")
    )
    snapshot = (
        daily_bytes.join(first.select(*DB_KEY, "as_of"), DB_KEY)
        .where(F.col("usage_date") == F.col("as_of"))
        .select(*DB_KEY, round_quotient(F.col("bytes"), GB).alias("compressed_gb"))
    )
    measured = ratio_from_sizes(sizes.join(first, DB_KEY).select(*DB_KEY, "size_gb", "first_run"), snapshot)
    measured = measured.join(first.select(*DB_KEY, "first_run"), DB_KEY)
    measured.write.parquet(f"{state_dir}/new_ratios")
    measured = spark.read.parquet(f"{state_dir}/new_ratios")

    cache.append(measured, run_tag=F.concat(F.lit("run-"), F.col("first_run")))

    # Price every run in one plan, then keep databases with a ratio at that run.
    periods = runs.select(F.col("run_id").alias("period_id"), "start", "end", "as_of")
    costs = costs_for_periods(daily_bytes, daily_credits, periods, t.accounts, GB).withColumnRenamed("period_id", "run_id")
    running = costs.join(runs.select("run_id", "all_databases"), "run_id").join(
        listed_accounts.withColumn("listed", F.lit(True)), "account_key", "left"
    ).where(F.col("all_databases") | F.col("listed").isNotNull())
    old = effective_ratios(original).where(F.col("ratio").isNotNull()).select(*DB_KEY, F.col("ratio").alias("old_ratio"))
    new = measured.select(*DB_KEY, F.col("ratio").cast("decimal(18,2)").alias("new_ratio"), "first_run")
    rated = (
        running.join(old, DB_KEY, "left")
        .join(new, DB_KEY, "left")
        .withColumn(
            "ratio",
            F.coalesce(F.col("old_ratio"), F.when(F.col("first_run") <= F.col("run_id"), F.col("new_ratio"))),
        )
        .where(F.col("ratio").isNotNull())
    )
    report = rated.select(
        "run_id",
        *[
            round_money(F.col("ratio") * F.col("avg_daily_storage_gb")).cast("double").alias(c)
            if c == "avg_daily_uncompressed_gb"
            else F.col(c)
            for c in REPORT_COLUMNS
        ],
    )
    report.write.parquet(f"{state_dir}/reports")
    report = spark.read.parquet(f"{state_dir}/reports")
    csv_rows = report.withColumn("avg_daily_uncompressed_gb", F.col("avg_daily_uncompressed_gb").cast("decimal(18,2)"))
    run_ids = [r["run_id"] for r in runs.select("run_id").collect()]
    write_run_csvs(spark, csv_rows, run_ids, f"{state_dir}/csv", ["account_id", "database_name"])
    return report


def write_run_csvs(spark: SparkSession, rows: DataFrame, run_ids: list[int], folder: str, order: list[str]) -> None:
    """One CSV per run with all columns but ``run_id``, sorted by ``order``; empty runs get the header only."""
    parts = f"{folder}/parts"
    (
        rows.repartition("run_id")
        .sortWithinPartitions("run_id", *order)
        .write.partitionBy("run_id")
        .options(**CSV_OPTIONS)
        .csv(parts)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    header = ",".join(c for c in rows.columns if c != "run_id") + "\n"
    for run_id in sorted(run_ids):
        target = jvm.org.apache.hadoop.fs.Path(f"{folder}/run_{run_id}.csv")
        fs = target.getFileSystem(conf)
        source_dir = jvm.org.apache.hadoop.fs.Path(f"{parts}/run_id={run_id}")
        files = (
            [s.getPath() for s in fs.listStatus(source_dir) if s.getPath().getName().startswith("part-")]
            if path_exists(spark, f"{parts}/run_id={run_id}")
            else []
        )
        if files:
            fs.rename(files[0], target)
        else:
            stream = fs.create(target, False)
            stream.write(bytearray(header.encode("utf-8")))
            stream.close()


# Reference SQL (DuckDB) restating the run resolution.

_YMD_SQL = "regexp_full_match(trim({s}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')"


def _parse_ymd_sql(s: str) -> str:
    parts = f"string_split(trim({s}), '-')"
    return (
        f"CASE WHEN {_YMD_SQL.format(s=s)} THEN try(make_date(CAST({parts}[1] AS BIGINT), "
        f"CAST({parts}[2] AS BIGINT), CAST({parts}[3] AS BIGINT))) END"
    )


RESOLVE_REPORT_PERIODS_SQL = f"""WITH r AS (
  SELECT run_id, CAST(requested_at AS DATE) AS as_of, period_mode,
         CASE WHEN all_databases = 'True' THEN true WHEN all_databases = 'False' THEN false END AS all_databases,
         date_from, date_to
  FROM report_runs
), b AS (
  SELECT *,
         CASE WHEN period_mode = 'W' THEN CAST(date_trunc('week', as_of) - INTERVAL 7 DAY AS DATE)
              WHEN period_mode = 'M' THEN CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE)
              ELSE {_parse_ymd_sql('date_from')} END AS s,
         CASE WHEN period_mode = 'W' THEN CAST(date_trunc('week', as_of) - INTERVAL 1 DAY AS DATE)
              WHEN period_mode = 'M' THEN CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE)
              ELSE {_parse_ymd_sql('date_to')} END AS e
  FROM r
), v AS (SELECT *, s IS NOT NULL AND e IS NOT NULL AND e >= s AND all_databases IS NOT NULL AS ok FROM b)
SELECT run_id, as_of, period_mode,
       CASE WHEN ok THEN s END AS start_date, CASE WHEN ok THEN e END AS end_date,
       CASE WHEN ok THEN CAST(e - s + 1 AS INTEGER) END AS days,
       CASE WHEN ok AND day(e) - day(s) + 1 <> 0 THEN CAST(day(e) - day(s) + 1 AS INTEGER) END AS legacy_days,
       all_databases, CASE WHEN ok THEN 'valid' ELSE 'invalid' END AS status
FROM v"""
