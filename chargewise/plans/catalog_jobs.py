"""Jobs over names, scope and the ratio cache: parsing, validation and coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.naming import (
    account_environment,
    account_region,
    account_type_of,
    billed_class_of_warehouse,
    cache_key,
    cache_prefix,
    customer_of,
    database_of_warehouse,
    name_after_two_tokens,
    ratio_file_name,
    warehouse_name_for,
)
from chargewise.operators.scope import (
    active_scope,
    running_accounts,
    scope_tables,
    select_scope as scope_rows,
    skipped_accounts,
    uncached,
)
from chargewise.operators.storage import current_storage, daily_storage_bytes, period_storage, snapshot_storage
from chargewise.plans.common import inputs, params_for
from chargewise.plans.sql_parts import (
    CURRENT_STORAGE_SQL,
    DEFAULT_PARAMS_SQL,
    PERIOD_AVERAGE_SQL,
    SNAPSHOT_SQL,
    account_type_sql,
    customer_sql,
    warehouse_name_sql,
)
from chargewise.sources.ratio_cache import effective_ratios

DB_KEY = ["account_key", "database_name"]


def database_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and account type parsed from each catalog database name."""
    names = inputs(spark, data_dir).database_catalog.select(*DB_KEY).distinct()
    name = F.col("database_name")
    return names.select(*DB_KEY, customer_of(name).alias("customer"), account_type_of(name).alias("account_type"))


def database_warehouse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each database's SPM and INT warehouse names and whether metering has seen them."""
    t = inputs(spark, data_dir)
    names = t.database_catalog.select(*DB_KEY).distinct()
    seen = (
        t.warehouse_metering.select("account_key", "warehouse_name")
        .distinct()
        .withColumn("cls", billed_class_of_warehouse(F.col("warehouse_name")))
        .where(F.col("cls").isNotNull())
        .groupBy("account_key", database_of_warehouse(F.col("warehouse_name")).alias("database_name"))
        .agg(
            F.max(F.col("cls") == "SPM").alias("spm_metered"),
            F.max(F.col("cls") == "INT").alias("int_metered"),
        )
    )
    name = F.col("database_name")
    return names.join(seen, DB_KEY, "left").select(
        *DB_KEY,
        warehouse_name_for(name, "SPM").alias("spm_warehouse"),
        warehouse_name_for(name, "INT").alias("int_warehouse"),
        F.coalesce(F.col("spm_metered"), F.lit(False)).alias("spm_metered"),
        F.coalesce(F.col("int_metered"), F.lit(False)).alias("int_metered"),
    )


def account_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Environment, region and legacy cache-file prefix of each account key."""
    key = F.col("account_key")
    return inputs(spark, data_dir).accounts.select(
        "account_key",
        "account_id",
        account_environment(key).alias("environment"),
        account_region(key).alias("region"),
        cache_prefix(key).alias("cache_prefix"),
        ratio_file_name(key).alias("file_name"),
    )


def cache_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy cache keys of cached ratios, and whether each parses back to its database."""
    t = inputs(spark, data_dir)
    keys = t.ratio_cache.select(*DB_KEY).distinct().join(t.accounts.select("account_key"), "account_key", "left_semi")
    built = keys.withColumn("cache_key", cache_key(F.col("account_key"), F.col("database_name")))
    parsed = built.withColumn("parsed_name", name_after_two_tokens(F.col("cache_key")))
    return parsed.select(
        *DB_KEY,
        "cache_key",
        "parsed_name",
        F.coalesce(F.col("parsed_name") == F.col("database_name"), F.lit(False)).alias("round_trip"),
    )


def select_scope(spark: SparkSession, data_dir: str, all_databases: bool = True, deny_list=None) -> DataFrame:
    """Which databases each running account measures."""
    t = inputs(spark, data_dir)
    return scope_rows(t.accounts, t.scope_list, t.database_catalog, all_databases, deny_list)


def skip_unavailable_accounts(
    spark: SparkSession, data_dir: str, as_of: date | None = None, all_databases: bool = True
) -> DataFrame:
    """Running accounts with no storage snapshot on the as-of day."""
    t = inputs(spark, data_dir)
    p = params_for(t, as_of)
    return skipped_accounts(t.accounts, t.scope_list, current_storage(t.storage_history), p.as_of, all_databases)


def uncached_databases(
    spark: SparkSession, data_dir: str, as_of: date | None = None, all_databases: bool = True, deny_list=None
) -> DataFrame:
    """In-scope databases of accounts with a snapshot that have no cache row yet."""
    t = inputs(spark, data_dir)
    p = params_for(t, as_of)
    scope = scope_rows(t.accounts, t.scope_list, t.database_catalog, all_databases, deny_list)
    return uncached(active_scope(scope, current_storage(t.storage_history), p.as_of), t.ratio_cache)


def scope_table_listing(spark: SparkSession, data_dir: str, all_databases: bool = True, deny_list=None) -> DataFrame:
    """Tables to size for each in-scope database, without system-schema views."""
    t = inputs(spark, data_dir)
    scope = scope_rows(t.accounts, t.scope_list, t.database_catalog, all_databases, deny_list)
    return scope_tables(scope, t.table_catalog).select(
        "account_key", "table_id", "database_name", "table_schema", "table_name", "table_type", "location"
    )


def scope_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List-mode scope entries: repeats, and names the catalog does not know (with a case-insensitive match)."""
    t = inputs(spark, data_dir)
    entries = t.scope_list.groupBy(*DB_KEY).agg(F.count(F.lit(1)).alias("occurrences"))
    known = t.database_catalog.select(*DB_KEY).distinct()
    folded = known.groupBy("account_key", F.lower("database_name").alias("folded")).agg(F.min("database_name").alias("case_match"))
    flagged = entries.join(known.withColumn("in_catalog", F.lit(True)), DB_KEY, "left")
    return flagged.join(
        folded, (flagged["account_key"] == folded["account_key"]) & (F.lower(flagged["database_name"]) == folded["folded"]), "left"
    ).select(
        flagged["account_key"],
        flagged["database_name"],
        "occurrences",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        F.when(F.col("in_catalog").isNull(), F.col("case_match")).alias("case_match"),
    )


def read_ratio_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effective cache: one ratio per key, the first ever saved, with the number of copies."""
    return effective_ratios(inputs(spark, data_dir).ratio_cache)


def stale_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached ratios whose database is missing from the catalog or exists only as dropped."""
    t = inputs(spark, data_dir)
    live = t.database_catalog.groupBy(*DB_KEY).agg(F.max(F.col("deleted").isNull()).alias("any_live"))
    cached = effective_ratios(t.ratio_cache)
    status = F.when(F.col("any_live").isNull(), F.lit("missing")).when(~F.col("any_live"), F.lit("dropped"))
    return (
        cached.join(live, DB_KEY, "left")
        .select(*DB_KEY, status.alias("status"), "ratio", "measured_at")
        .where(F.col("status").isNotNull())
    )


def ratio_refresh_candidates(
    spark: SparkSession, data_dir: str, as_of: date | None = None, change_limit: float = 0.25
) -> DataFrame:
    """Cached ratios worth measuring again, with the reasons.

    Cached ratios never expire, so a database that grew, shrank or gained
    tables keeps pricing with an old ratio.  For every cached database this
    compares its compressed storage on the first usage day on or after the day
    the ratio was measured (the baseline) with the as-of day, counts catalog
    tables created after the measurement, and lists why a fresh measurement
    is due:

    * ``fallback_ratio``: the entry holds the size itself, not a ratio
      (no snapshot, or a zero compressed size, when it was measured);
    * ``new_tables``: tables were created in the database after the measurement;
    * ``size_changed``: storage moved by at least ``change_limit`` (relative)
      from the baseline.

    Bytes are exact sums of the current daily rows; ``change`` is null when
    either day has no storage or the baseline is zero.  Work grows with the
    storage feed only through one daily rollup and a join to the (small,
    one row per database) cache.
    """
    t = inputs(spark, data_dir)
    p = params_for(t, as_of)
    cached = effective_ratios(t.ratio_cache).select(*DB_KEY, "ratio", "ratio_status", "measured_at")
    daily = daily_storage_bytes(current_storage(t.storage_history).where(F.col("usage_date") <= F.lit(p.as_of)))
    since = (
        daily.join(cached.select(*DB_KEY, F.to_date("measured_at").alias("measured_on")), DB_KEY)
        .where(F.col("usage_date") >= F.col("measured_on"))
        .groupBy(*DB_KEY)
        .agg(F.min(F.struct(F.col("usage_date").alias("day"), F.col("bytes").alias("bytes"))).alias("first"))
        .select(*DB_KEY, F.col("first.day").alias("baseline_date"), F.col("first.bytes").alias("baseline_bytes"))
    )
    now = daily.where(F.col("usage_date") == F.lit(p.as_of)).select(*DB_KEY, F.col("bytes").alias("current_bytes"))
    created_since = (
        t.table_catalog.select("account_key", F.col("table_catalog").alias("database_name"), "created")
        .join(cached.select(*DB_KEY, "measured_at"), DB_KEY)
        .where(F.col("created") > F.col("measured_at"))
        .groupBy(*DB_KEY)
        .agg(F.count(F.lit(1)).alias("new_tables"))
    )
    change = F.when(
        F.col("baseline_bytes") != 0,
        (F.col("current_bytes") - F.col("baseline_bytes")).cast("double") / F.col("baseline_bytes").cast("double"),
    )
    rows = (
        cached.join(since, DB_KEY, "left")
        .join(now, DB_KEY, "left")
        .join(created_since, DB_KEY, "left")
        .select(
            *DB_KEY,
            "ratio",
            "ratio_status",
            "measured_at",
            "baseline_date",
            F.col("baseline_bytes").cast("decimal(38,0)").alias("baseline_bytes"),
            F.col("current_bytes").cast("decimal(38,0)").alias("current_bytes"),
            change.alias("change"),
            F.coalesce(F.col("new_tables"), F.lit(0)).cast("long").alias("new_tables"),
        )
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("ratio_status").isin("no_snapshot", "zero_compressed"), F.lit("fallback_ratio")),
            F.when(F.col("new_tables") > 0, F.lit("new_tables")),
            F.when(F.abs(F.col("change")) >= F.lit(change_limit), F.lit("size_changed")),
        )
    )
    return rows.withColumn("reasons", reasons).withColumn("refresh", F.size("reasons") > 0)


def report_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    start: date | None = None,
    end: date | None = None,
    all_databases: bool = True,
    deny_list=None,
) -> DataFrame:
    """For every in-scope or cached database: does it reach the report, and if not, why."""
    t = inputs(spark, data_dir)
    p = params_for(t, as_of, start, end, all_databases, deny_list)
    cur = current_storage(t.storage_history)
    scope = scope_rows(t.accounts, t.scope_list, t.database_catalog, p.all_databases, p.deny_list)
    cached = effective_ratios(t.ratio_cache)
    keys = scope.select(*DB_KEY).unionByName(cached.select(*DB_KEY)).distinct()
    running = running_accounts(t.accounts, t.scope_list, p.all_databases).join(
        skipped_accounts(t.accounts, t.scope_list, cur, p.as_of, p.all_databases).select("account_key"), "account_key", "left_anti"
    )
    flags = (
        keys.join(scope.withColumn("in_scope", F.lit(True)), DB_KEY, "left")
        .join(running.withColumn("running", F.lit(True)), "account_key", "left")
        .join(snapshot_storage(cur, p.as_of, p.unit_bytes).select(*DB_KEY).withColumn("snap", F.lit(True)), DB_KEY, "left")
        .join(period_storage(cur, p.start, p.end, p.unit_bytes).select(*DB_KEY).withColumn("avg", F.lit(True)), DB_KEY, "left")
        .join(cached.where(F.col("ratio").isNotNull()).select(*DB_KEY).withColumn("has_ratio", F.lit(True)), DB_KEY, "left")
    )
    reason = (
        F.when(F.col("running").isNull(), F.lit("account_not_running"))
        .when(F.col("snap").isNull(), F.lit("no_snapshot"))
        .when(F.col("avg").isNull(), F.lit("no_period_storage"))
        .when(F.col("has_ratio").isNull(), F.lit("no_ratio"))
        .otherwise(F.lit("reported"))
    )
    return flags.select(*DB_KEY, F.coalesce(F.col("in_scope"), F.lit(False)).alias("in_scope"), reason.alias("reason"))


# Reference SQL (DuckDB) restating each job's result with the default parameters.


def _cap(expr: str) -> str:
    return f"upper(left({expr}, 1)) || lower(substr({expr}, 2))"


_ENV = _cap("string_split(account_key, '-')[1]")
_REGION_PART = "string_split(account_key, '-')[2]"
_REGION = f"CASE WHEN len(string_split(account_key, '-')) >= 2 THEN {_cap(_REGION_PART)} END"

DATABASE_NAME_PARTS_SQL = f"""SELECT DISTINCT account_key, database_name,
       {customer_sql('database_name')} AS customer, {account_type_sql('database_name')} AS account_type
FROM database_catalog"""

DATABASE_WAREHOUSE_NAMES_SQL = f"""WITH n AS (SELECT DISTINCT account_key, database_name FROM database_catalog),
w AS (SELECT DISTINCT account_key, warehouse_name FROM warehouse_metering)
SELECT account_key, database_name,
       {warehouse_name_sql('database_name', 'SPM')} AS spm_warehouse,
       {warehouse_name_sql('database_name', 'INT')} AS int_warehouse,
       EXISTS (SELECT 1 FROM w WHERE w.account_key = n.account_key AND w.warehouse_name = {warehouse_name_sql('n.database_name', 'SPM')}) AS spm_metered,
       EXISTS (SELECT 1 FROM w WHERE w.account_key = n.account_key AND w.warehouse_name = {warehouse_name_sql('n.database_name', 'INT')}) AS int_metered
FROM n"""

ACCOUNT_KEY_PARTS_SQL = f"""SELECT account_key, account_id, {_ENV} AS environment, {_REGION} AS region,
       {_ENV} || '_' || {_REGION} AS cache_prefix, 'dbratiofile' || {_ENV} || '_' || {_REGION} AS file_name
FROM accounts"""

CACHE_KEYS_SQL = f"""WITH k AS (
  SELECT DISTINCT account_key, database_name FROM ratio_cache WHERE account_key IN (SELECT account_key FROM accounts)
), c AS (SELECT *, {_ENV} || '_' || {_REGION} || '_' || database_name AS cache_key FROM k)
SELECT account_key, database_name, cache_key,
       array_to_string(string_split(cache_key, '_')[3:], '_') AS parsed_name,
       coalesce(array_to_string(string_split(cache_key, '_')[3:], '_') = database_name, false) AS round_trip
FROM c"""

_SCOPE_SQL = """scope AS (
  SELECT DISTINCT account_key, database_name FROM database_catalog
  WHERE account_key IN (SELECT account_key FROM accounts)
)"""

SELECT_SCOPE_SQL = f"""WITH {_SCOPE_SQL} SELECT * FROM scope"""

SKIP_UNAVAILABLE_ACCOUNTS_SQL = f"""WITH {DEFAULT_PARAMS_SQL}
SELECT account_key, account_id, 'no_snapshot' AS reason FROM accounts
WHERE account_key NOT IN (SELECT s.account_key FROM storage_history s, p WHERE s.usage_date = p.as_of)"""

UNCACHED_DATABASES_SQL = f"""WITH {DEFAULT_PARAMS_SQL}, {_SCOPE_SQL}
SELECT account_key, database_name FROM scope
WHERE account_key IN (SELECT s.account_key FROM storage_history s, p WHERE s.usage_date = p.as_of)
  AND NOT EXISTS (SELECT 1 FROM ratio_cache r WHERE r.account_key = scope.account_key AND r.database_name = scope.database_name)"""

SCOPE_TABLE_LISTING_SQL = f"""WITH {_SCOPE_SQL}
SELECT t.account_key, t.table_id, t.table_catalog AS database_name, t.table_schema, t.table_name, t.table_type, t.location
FROM table_catalog t JOIN scope s ON s.account_key = t.account_key AND s.database_name = t.table_catalog
WHERE t.table_schema <> 'INFORMATION_SCHEMA'"""

SCOPE_LIST_VALIDATION_SQL = """WITH e AS (SELECT account_key, database_name, count(*) AS occurrences FROM scope_list GROUP BY ALL),
k AS (SELECT DISTINCT account_key, database_name FROM database_catalog)
SELECT e.account_key, e.database_name, e.occurrences,
       EXISTS (SELECT 1 FROM k WHERE k.account_key = e.account_key AND k.database_name = e.database_name) AS in_catalog,
       CASE WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.account_key = e.account_key AND k.database_name = e.database_name)
            THEN (SELECT min(k.database_name) FROM k WHERE k.account_key = e.account_key AND lower(k.database_name) = lower(e.database_name))
       END AS case_match
FROM e"""

_EFFECTIVE_SQL = """eff AS (
  SELECT account_key, database_name, ratio, ratio_status, measured_at, copies FROM (
    SELECT *, count(*) OVER (PARTITION BY account_key, database_name) AS copies,
           row_number() OVER (PARTITION BY account_key, database_name ORDER BY measured_at ASC, ratio ASC NULLS LAST, ratio_status ASC) AS rn
    FROM ratio_cache)
  WHERE rn = 1
)"""

READ_RATIO_CACHE_SQL = f"""WITH {_EFFECTIVE_SQL} SELECT * FROM eff"""

STALE_CACHE_ENTRIES_SQL = f"""WITH {_EFFECTIVE_SQL},
live AS (SELECT account_key, database_name, bool_or(deleted IS NULL) AS any_live FROM database_catalog GROUP BY ALL)
SELECT e.account_key, e.database_name,
       CASE WHEN l.any_live IS NULL THEN 'missing' ELSE 'dropped' END AS status, e.ratio, e.measured_at
FROM eff e LEFT JOIN live l USING (account_key, database_name)
WHERE l.any_live IS NULL OR NOT l.any_live"""

RATIO_REFRESH_CANDIDATES_SQL = f"""WITH {DEFAULT_PARAMS_SQL}, {CURRENT_STORAGE_SQL}, {_EFFECTIVE_SQL},
daily AS (
  SELECT account_key, database_name, usage_date, sum(average_database_bytes + average_failsafe_bytes) AS bytes
  FROM cur, p WHERE usage_date <= p.as_of GROUP BY account_key, database_name, usage_date
),
since AS (
  SELECT account_key, database_name, baseline_date, baseline_bytes FROM (
    SELECT d.account_key, d.database_name, d.usage_date AS baseline_date, d.bytes AS baseline_bytes,
           row_number() OVER (PARTITION BY d.account_key, d.database_name ORDER BY d.usage_date) AS rn
    FROM daily d JOIN eff e USING (account_key, database_name)
    WHERE d.usage_date >= CAST(e.measured_at AS DATE))
  WHERE rn = 1
),
now AS (SELECT d.account_key, d.database_name, d.bytes AS current_bytes FROM daily d, p WHERE d.usage_date = p.as_of),
created_since AS (
  SELECT c.account_key, c.table_catalog AS database_name, count(*) AS new_tables
  FROM table_catalog c JOIN eff e ON c.account_key = e.account_key AND c.table_catalog = e.database_name
  WHERE c.created > e.measured_at GROUP BY ALL
),
rows AS (
  SELECT e.account_key, e.database_name, e.ratio, e.ratio_status, e.measured_at, s.baseline_date,
         CAST(s.baseline_bytes AS DECIMAL(38,0)) AS baseline_bytes, CAST(n.current_bytes AS DECIMAL(38,0)) AS current_bytes,
         CASE WHEN s.baseline_bytes <> 0 THEN CAST(n.current_bytes - s.baseline_bytes AS DOUBLE) / CAST(s.baseline_bytes AS DOUBLE) END AS change,
         coalesce(c.new_tables, 0) AS new_tables
  FROM eff e
  LEFT JOIN since s USING (account_key, database_name)
  LEFT JOIN now n USING (account_key, database_name)
  LEFT JOIN created_since c USING (account_key, database_name)
)
SELECT *, len(reasons) > 0 AS refresh FROM (
  SELECT *, list_filter([
      CASE WHEN ratio_status IN ('no_snapshot', 'zero_compressed') THEN 'fallback_ratio' END,
      CASE WHEN new_tables > 0 THEN 'new_tables' END,
      CASE WHEN abs(change) >= 0.25 THEN 'size_changed' END], lambda x: x IS NOT NULL) AS reasons
  FROM rows)"""

REPORT_COVERAGE_SQL = f"""WITH {DEFAULT_PARAMS_SQL}, {CURRENT_STORAGE_SQL}, {SNAPSHOT_SQL}, {PERIOD_AVERAGE_SQL}, {_SCOPE_SQL}, {_EFFECTIVE_SQL},
keys AS (SELECT account_key, database_name FROM scope UNION SELECT account_key, database_name FROM eff),
running AS (SELECT account_key FROM accounts WHERE account_key IN (SELECT c.account_key FROM cur c, p WHERE c.usage_date = p.as_of))
SELECT k.account_key, k.database_name,
       EXISTS (SELECT 1 FROM scope s WHERE s.account_key = k.account_key AND s.database_name = k.database_name) AS in_scope,
       CASE WHEN k.account_key NOT IN (SELECT account_key FROM running) THEN 'account_not_running'
            WHEN NOT EXISTS (SELECT 1 FROM snap s WHERE s.account_key = k.account_key AND s.database_name = k.database_name) THEN 'no_snapshot'
            WHEN NOT EXISTS (SELECT 1 FROM avg_storage v WHERE v.account_key = k.account_key AND v.database_name = k.database_name) THEN 'no_period_storage'
            WHEN NOT EXISTS (SELECT 1 FROM eff e WHERE e.account_key = k.account_key AND e.database_name = k.database_name AND e.ratio IS NOT NULL) THEN 'no_ratio'
            ELSE 'reported' END AS reason
FROM keys k"""
