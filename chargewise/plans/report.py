"""The consolidated report: measure missing ratios, then price every database.

Two plans run one after the other:

``measure``  scope -> uncached -> tables -> per-location estimate -> rejects
             -> database size -> ratio -> append to the cache
``report``   snapshot + period average + priced credits, joined to the cache
             as re-read after the append -> uncompressed size -> CSV

The report reads the cache fresh, so a measured ratio is evaluated once and
every cached database of a running account is reported, whether or not it
was listed for measurement.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.numeric import round_money
from chargewise.operators.ratios import drift, ratio_from_sizes
from chargewise.operators.scope import running_accounts, skipped_accounts
from chargewise.operators.sizing import database_sizes, estimate_locations
from chargewise.operators.storage import current_storage, snapshot_storage
from chargewise.operators.scope import listed_tables
from chargewise.functions.numeric import GB, half_up_sql
from chargewise.plans.common import inputs, monthly_cost, params_for
from chargewise.plans.sizing_jobs import LOCATION_ESTIMATES_SQL
from chargewise.plans.sql_parts import COST_PREFIX_SQL
from chargewise.plans.measure import Measurement, measure_ratios
from chargewise.schemas import REPORT, REPORT_COLUMNS
from chargewise.session import new_run_dir, new_state_dir
from chargewise.settings import ReportParams
from chargewise.sources.ratio_cache import RatioCache, effective_ratios
from chargewise.sources.report_csv import REPORT_FILE, read_csv, replace_file, write_csv
from chargewise.sources.tables import Tables

DB_KEY = ["account_key", "database_name"]


@dataclass
class ReportRun:
    """Everything a report run produced."""

    report: DataFrame
    measurement: Measurement
    skipped: DataFrame
    csv_path: str
    state_dir: str


def price_report(tables: Tables, params: ReportParams, cache: RatioCache, accounts: DataFrame) -> DataFrame:
    """Report rows of running accounts whose databases have an effective ratio."""
    running = running_accounts(accounts, tables.scope_list, params.all_databases)
    costs = monthly_cost(tables, params, accounts.join(running, "account_key", "left_semi"))
    ratios = cache.effective().where(F.col("ratio").isNotNull()).select(*DB_KEY, "ratio")
    return costs.join(ratios, DB_KEY, "inner").select(
        *[
            round_money(F.col("ratio") * F.col("avg_daily_storage_gb")).cast("double").alias(c)
            if c == "avg_daily_uncompressed_gb"
            else F.col(c)
            for c in REPORT_COLUMNS
        ]
    )


def run_report(
    spark: SparkSession,
    tables: Tables,
    params: ReportParams,
    cache: RatioCache,
    state_dir: str,
    accounts: DataFrame | None = None,
    batches: int = 1,
    csv_names: dict[str, str] | None = None,
) -> ReportRun:
    """Measure, append, price and write one report; ``accounts`` may restrict the run."""
    state_dir = new_run_dir(state_dir)
    accounts = tables.accounts if accounts is None else accounts
    scoped = tables.replacing(accounts=accounts)
    measurement = measure_ratios(spark, scoped, params, cache, f"{state_dir}/measure", batches=batches)
    cur = current_storage(tables.storage_history)
    skipped = skipped_accounts(accounts, tables.scope_list, cur, params.as_of, params.all_databases)
    skipped.write.parquet(f"{state_dir}/skipped_accounts")
    measurement.rejects.write.parquet(f"{state_dir}/rejected_databases")
    price_report(tables, params, cache, accounts).write.parquet(f"{state_dir}/report")
    report = spark.read.schema(REPORT).parquet(f"{state_dir}/report")
    csv_path = write_csv(spark, report, f"{state_dir}/csv", names=csv_names)
    return ReportRun(report, measurement, spark.read.parquet(f"{state_dir}/skipped_accounts"), csv_path, state_dir)


def _cache_for(spark: SparkSession, tables: Tables, state_dir: str, cache_dir: str | None = None) -> RatioCache:
    """The ratio cache: the seed table plus rows appended under ``cache_dir``.

    ``cache_dir`` is the persistent folder that runs share; by default a run
    keeps its appended rows in its own state folder.
    """
    return RatioCache(spark, tables.ratio_cache, cache_dir or f"{state_dir}/ratio_cache")


def consolidated_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    start: date | None = None,
    end: date | None = None,
    all_databases: bool = True,
    deny_list=None,
    state_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Priced storage and credit report for every running account, measuring missing ratios first."""
    tables = inputs(spark, data_dir)
    params = params_for(tables, as_of, start, end, all_databases, deny_list)
    state_dir = state_dir or new_state_dir(spark, "consolidated_report")
    return run_report(spark, tables, params, _cache_for(spark, tables, state_dir, cache_dir), state_dir).report


def account_report(
    spark: SparkSession,
    data_dir: str,
    account_key: str | None = None,
    as_of: date | None = None,
    start: date | None = None,
    end: date | None = None,
    all_databases: bool = True,
    deny_list=None,
    state_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """The report of one account (default: the first account key), measuring only its databases."""
    tables = inputs(spark, data_dir)
    params = params_for(tables, as_of, start, end, all_databases, deny_list)
    if account_key is None:
        account_key = tables.accounts.agg(F.min("account_key")).first()[0]
    accounts = tables.accounts.where(F.col("account_key") == F.lit(account_key))
    state_dir = state_dir or new_state_dir(spark, "account_report")
    return run_report(spark, tables, params, _cache_for(spark, tables, state_dir, cache_dir), state_dir, accounts=accounts).report


def write_report_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    start: date | None = None,
    end: date | None = None,
    all_databases: bool = True,
    deny_list=None,
    state_dir: str | None = None,
    cache_dir: str | None = None,
    csv_names: dict[str, str] | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Run the consolidated report, write it to the one file ``csv_path`` and return that file read back.

    An older report at that path is overwritten once the new one is complete; by default
    it is ``report.csv`` in the state folder, where each run also keeps its own copy.
    ``csv_names`` maps report columns to the headers that the file's readers expect.
    """
    tables = inputs(spark, data_dir)
    params = params_for(tables, as_of, start, end, all_databases, deny_list)
    state_dir = state_dir or new_state_dir(spark, "write_report_csv")
    run = run_report(spark, tables, params, _cache_for(spark, tables, state_dir, cache_dir), state_dir, csv_names=csv_names)
    csv_path = csv_path or f"{state_dir}/{REPORT_FILE}"
    replace_file(spark, run.csv_path, csv_path)
    return read_csv(spark, csv_path)


def measure_database_ratios(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    all_databases: bool = True,
    deny_list=None,
    state_dir: str | None = None,
    cache_dir: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Measure and append ratios of in-scope uncached databases; rejects go to the state folder."""
    tables = inputs(spark, data_dir)
    params = params_for(tables, as_of, None, None, all_databases, deny_list)
    state_dir = state_dir or new_state_dir(spark, "measure_database_ratios")
    cache = _cache_for(spark, tables, state_dir, cache_dir)
    run_dir = new_run_dir(state_dir)
    m = measure_ratios(spark, tables, params, cache, f"{run_dir}/measure", batches=batches)
    m.rejects.write.parquet(f"{run_dir}/rejected_databases")
    return m.ratios


def rebuild_ratio_cache(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    all_databases: bool = True,
    deny_list=None,
    state_dir: str | None = None,
) -> DataFrame:
    """Re-measure every in-scope database into a new, empty cache; the old one is left as it is."""
    tables = inputs(spark, data_dir)
    params = params_for(tables, as_of, None, None, all_databases, deny_list)
    state_dir = state_dir or new_state_dir(spark, "rebuild_ratio_cache")
    new_cache = RatioCache(spark, None, f"{state_dir}/new_ratio_cache")
    run_dir = new_run_dir(state_dir)
    m = measure_ratios(spark, tables, params, new_cache, f"{run_dir}/measure")
    m.rejects.write.parquet(f"{run_dir}/rejected_databases")
    return m.ratios


def resume_ratio_measurement(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    all_databases: bool = True,
    deny_list=None,
    state_dir: str | None = None,
    cache_dir: str | None = None,
    batches: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Measure in batches; if the run stops, restart it from its state folder until it completes.

    ``stop_after`` interrupts the first attempt after that many batches, the
    way a lost driver would.
    """
    from chargewise.plans.measure import MeasurementStopped

    tables = inputs(spark, data_dir)
    params = params_for(tables, as_of, None, None, all_databases, deny_list)
    state_dir = state_dir or new_state_dir(spark, "resume_ratio_measurement")
    cache = _cache_for(spark, tables, state_dir, cache_dir)
    tag = f"{state_dir}/measure"
    try:
        m = measure_ratios(spark, tables, params, cache, tag, batches=batches, stop_after=stop_after)
    except MeasurementStopped:
        m = measure_ratios(spark, tables, params, cache, tag, batches=batches)
    return m.ratios


def ratio_drift_check(
    spark: SparkSession, data_dir: str, as_of: date | None = None, threshold: float = 0.2
) -> DataFrame:
    """Compare each cached ratio with the ratio its database would be measured at now."""
    tables = inputs(spark, data_dir)
    params = params_for(tables, as_of)
    cached = effective_ratios(tables.ratio_cache).where(F.col("ratio").isNotNull())
    databases = cached.select(*DB_KEY).join(tables.database_catalog.select(*DB_KEY), DB_KEY, "left_semi")
    listed = listed_tables(tables.table_catalog).join(databases, DB_KEY, "left_semi")
    sizes = database_sizes(databases, listed, estimate_locations(spark, data_dir, listed), params.unit_bytes)
    snapshot = snapshot_storage(current_storage(tables.storage_history), params.as_of, params.unit_bytes)
    fresh = ratio_from_sizes(sizes.where(F.col("readable")), snapshot)
    return drift(cached, fresh, threshold)


# Reference SQL (DuckDB).  User tables of the data folder are tenant_contacts and
# sensor_readings; all databases are in scope; the cache starts as the given table.

_SCOPE_TODO_SQL = """scope AS (
  SELECT DISTINCT account_key, database_name FROM database_catalog
  WHERE account_key IN (SELECT account_key FROM accounts)
),
active AS (SELECT * FROM scope WHERE account_key IN (SELECT account_key FROM snap))"""


def _measured_sql(todo: str) -> str:
    """Ratios of the databases in CTE ``todo`` (sizes, snapshot, status), as a CTE named ``measured``."""
    return f"""tbl AS (
  SELECT c.account_key, c.table_catalog AS database_name, e.table_bytes,
         c.location IN ('tenant_contacts', 'sensor_readings') AS readable
  FROM table_catalog c JOIN {todo} t ON t.account_key = c.account_key AND t.database_name = c.table_catalog
  LEFT JOIN est e ON e.location = c.location
  WHERE c.table_schema <> 'INFORMATION_SCHEMA'
),
sized AS (
  SELECT t.account_key, t.database_name, coalesce(bool_and(b.readable), true) AS readable,
         {half_up_sql('coalesce(sum(b.table_bytes), 0)', str(GB))} AS size_gb
  FROM {todo} t LEFT JOIN tbl b USING (account_key, database_name) GROUP BY ALL
),
measured AS (
  SELECT z.account_key, z.database_name, z.size_gb, s.compressed_gb,
         CASE WHEN s.compressed_gb > 0 THEN {half_up_sql('z.size_gb * 100', 's.compressed_gb * 100')} ELSE z.size_gb END AS ratio,
         CASE WHEN s.compressed_gb > 0 THEN 'measured' WHEN s.compressed_gb = 0 THEN 'zero_compressed' ELSE 'no_snapshot' END AS ratio_status
  FROM sized z LEFT JOIN snap s USING (account_key, database_name)
  WHERE z.readable AND z.database_name IN (SELECT database_name FROM database_catalog d WHERE d.account_key = z.account_key)
)"""


_MEASURE_PREFIX_SQL = f"""{COST_PREFIX_SQL}, {LOCATION_ESTIMATES_SQL}, {_SCOPE_TODO_SQL},
todo AS (
  SELECT * FROM active a
  WHERE NOT EXISTS (SELECT 1 FROM ratio_cache r WHERE r.account_key = a.account_key AND r.database_name = a.database_name)
),
{_measured_sql('todo')}"""

MEASURE_DATABASE_RATIOS_SQL = f"""WITH {_MEASURE_PREFIX_SQL}
SELECT account_key, database_name, CAST(size_gb AS DOUBLE) AS size_gb, compressed_gb, CAST(ratio AS DOUBLE) AS ratio, ratio_status
FROM measured"""

RESUME_RATIO_MEASUREMENT_SQL = MEASURE_DATABASE_RATIOS_SQL

REBUILD_RATIO_CACHE_SQL = f"""WITH {COST_PREFIX_SQL}, {LOCATION_ESTIMATES_SQL}, {_SCOPE_TODO_SQL},
{_measured_sql('active')}
SELECT account_key, database_name, CAST(size_gb AS DOUBLE) AS size_gb, compressed_gb, CAST(ratio AS DOUBLE) AS ratio, ratio_status
FROM measured"""

_REPORT_ROWS_SQL = f"""eff AS (
  SELECT account_key, database_name, ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY account_key, database_name ORDER BY measured_at, ratio NULLS LAST) AS rn
    FROM ratio_cache)
  WHERE rn = 1 AND ratio IS NOT NULL
  UNION ALL SELECT account_key, database_name, ratio FROM measured
),
report AS (
  SELECT c.report_date, c.account_id, c.customer, c.account_type, c.database_name,
         CAST(round(e.ratio * c.avg_daily_storage_gb, 2) AS DOUBLE) AS avg_daily_uncompressed_gb,
         c.avg_daily_storage_gb, c.spm_credits, c.int_credits, c.cost, c.account_key
  FROM cost c JOIN eff e USING (account_key, database_name)
)"""

CONSOLIDATED_REPORT_SQL = f"""WITH {_MEASURE_PREFIX_SQL}, {_REPORT_ROWS_SQL}
SELECT * EXCLUDE (account_key) FROM report"""

WRITE_REPORT_CSV_SQL = CONSOLIDATED_REPORT_SQL

ACCOUNT_REPORT_SQL = f"""WITH {_MEASURE_PREFIX_SQL}, {_REPORT_ROWS_SQL}
SELECT * EXCLUDE (account_key) FROM report WHERE account_key = (SELECT min(account_key) FROM accounts)"""

RATIO_DRIFT_CHECK_SQL = f"""WITH {COST_PREFIX_SQL}, {LOCATION_ESTIMATES_SQL},
cached AS (
  SELECT account_key, database_name, ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY account_key, database_name ORDER BY measured_at, ratio NULLS LAST) AS rn
    FROM ratio_cache)
  WHERE rn = 1 AND ratio IS NOT NULL
    AND (account_key, database_name) IN (SELECT (account_key, database_name) FROM database_catalog)
),
{_measured_sql('cached')}
SELECT c.account_key, c.database_name, c.ratio AS cached_ratio, CAST(m.ratio AS DOUBLE) AS fresh_ratio,
       CASE WHEN c.ratio <> 0 THEN (CAST(m.ratio AS DOUBLE) - CAST(c.ratio AS DOUBLE)) / CAST(c.ratio AS DOUBLE) END AS drift,
       abs(CASE WHEN c.ratio <> 0 THEN (CAST(m.ratio AS DOUBLE) - CAST(c.ratio AS DOUBLE)) / CAST(c.ratio AS DOUBLE) END) > 0.2 AS drifted
FROM cached c JOIN measured m USING (account_key, database_name)"""
