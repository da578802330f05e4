"""Jobs that size user tables and databases from their row text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.functions.rowtext import row_text, row_text_length as text_length
from chargewise.operators.scope import active_scope, clean_deny_list, listed_tables, select_scope, uncached
from chargewise.operators.ratios import unreadable_databases
from chargewise.operators.sizing import (
    RANDOM_SAMPLE_TARGET,
    SAMPLE_ROWS,
    database_sizes,
    distinct_locations,
    estimate_locations,
    first_rows,
    location_chunks,
    location_sizes,
    with_table_bytes,
)
from chargewise.operators.storage import current_storage
from chargewise.functions.numeric import GB, half_up_sql
from chargewise.plans.common import inputs, params_for
from chargewise.plans.sql_parts import DEFAULT_PARAMS_SQL
from chargewise.session import new_run_dir, new_state_dir
from chargewise.sources.user_tables import open_user_table

DB_KEY = ["account_key", "database_name"]


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count of every distinct catalog location, and how often it is listed."""
    t = inputs(spark, data_dir)
    listed = t.table_catalog.groupBy("location").agg(F.count(F.lit(1)).alias("listed"))
    sizes = location_sizes(spark, data_dir, distinct_locations(t.table_catalog), n=0)
    return listed.join(sizes.select("location", "readable", "total_rows"), "location", "left").select(
        "location", F.coalesce(F.col("readable"), F.lit(False)).alias("readable"), "total_rows", "listed"
    )


def estimate_table_size(spark: SparkSession, data_dir: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """Uncompressed text size of each readable location from its first ``n`` rows and exact count."""
    t = inputs(spark, data_dir)
    return (
        estimate_locations(spark, data_dir, t.table_catalog, n)
        .where(F.col("readable"))
        .select(
            "location",
            "total_rows",
            "sample_rows",
            F.col("sample_chars").cast("double").alias("sample_chars"),
            "table_bytes",
        )
    )


def listed_table_sizes(spark: SparkSession, data_dir: str, listing: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Size estimate of each table in ``listing``, whether known by name or by path and format.

    ``listing`` has ``location`` (any form of :mod:`chargewise.sources.user_tables`),
    ``schema`` (columns of JSON files, else null) and columns of its own, which are kept.
    Entries that can't be read go to ``unreadable_tables`` below ``state_dir`` with a reason.
    """
    run_dir = new_run_dir(state_dir or new_state_dir(spark, "listed_table_sizes"))
    schemas = {r["location"]: r["schema"] for r in listing.select("location", "schema").distinct().collect() if r["location"]}
    sized = listing.join(with_table_bytes(location_sizes(spark, data_dir, schemas, schemas=schemas)), "location", "left")
    readable = F.coalesce("readable", F.lit(False))
    sized.where(~readable).select(*listing.columns, F.coalesce("error", F.lit("no_location")).alias("reason")).write.parquet(
        f"{run_dir}/unreadable_tables"
    )
    return sized.where(readable).select(*listing.columns, "total_rows", "sample_rows", "table_bytes")


def sample_rows(spark: SparkSession, data_dir: str, table: str = "tenant_contacts", n: int = SAMPLE_ROWS) -> DataFrame:
    """The repeatable sample of a user table: its first ``n`` rows in ascending order of all columns."""
    df, reason = open_user_table(spark, data_dir, table)
    if df is None:
        raise ValueError(f"table {table!r} cannot be read: {reason}")
    return first_rows(df, n)


def row_text_length(spark: SparkSession, data_dir: str, tables: tuple = ("tenant_contacts", "sensor_readings")) -> DataFrame:
    """Every row of the given user tables with the length of its text rendering.

    ``row_key`` is the row's first column as text; ``chars`` the characters of
    the row text; ``size_chars`` its contribution to a size estimate (chars - 1).
    """
    parts = []
    for name in tables:
        df, reason = open_user_table(spark, data_dir, name)
        if df is None:
            continue
        first = df.columns[0]
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.col(f"`{first}`").cast("string").alias("row_key"),
                F.length(row_text(df.schema)).cast("long").alias("chars"),
                text_length(df.schema).cast("long").alias("size_chars"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, row_key string, chars long, size_chars long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sampled_table_size_estimate(
    spark: SparkSession, data_dir: str, target_rows: int = RANDOM_SAMPLE_TARGET, seed: int = 17
) -> DataFrame:
    """Row-text size of each readable location estimated from a hash-based random sample.

    Every row is kept with the chance ``target_rows / total_rows`` (at most 1),
    whatever its values, so equal rows are sampled like any others.  The estimate is the sample's mean
    row size times the exact row count (a ratio estimator).
    """
    t = inputs(spark, data_dir)
    counts = {
        r["location"]: r["total_rows"]
        for r in location_sizes(spark, data_dir, distinct_locations(t.table_catalog), n=0).where(F.col("readable")).collect()
    }
    schema = "location string, total_rows long, table_bytes double"
    folder = new_state_dir(spark, "sampled_table_size_estimate")
    spark.createDataFrame([], schema).write.parquet(folder)
    for chunk in location_chunks(counts):
        part = _sampled_chunk(spark, data_dir, {loc: counts[loc] for loc in chunk}, target_rows, seed)
        part.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _sampled_chunk(spark: SparkSession, data_dir: str, counts: dict, target_rows: int, seed: int) -> DataFrame:
    parts = []
    for location, total in sorted(counts.items()):
        df, _ = open_user_table(spark, data_dir, location)
        sampled = df.sample(fraction=min(1.0, target_rows / max(total, 1)), seed=seed).select(text_length(df.schema).cast("long").alias("chars"))
        parts.append(
            sampled.agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars")).select(
                F.lit(location).alias("location"),
                F.lit(total).cast("long").alias("total_rows"),
                F.when(F.col("n") > 0, F.col("chars").cast("double") * F.lit(float(total or 0)) / F.col("n")).alias("table_bytes"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_size_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable catalog tables ranked by estimated size within their database."""
    t = inputs(spark, data_dir)
    tables = listed_tables(t.table_catalog)
    estimates = estimate_locations(spark, data_dir, tables).where(F.col("readable")).select("location", "table_bytes")
    ranked = tables.join(estimates, "location").withColumn(
        "rank", F.rank().over(Window.partitionBy(*DB_KEY).orderBy(F.col("table_bytes").desc_nulls_last()))
    )
    return ranked.select("account_key", "table_id", "database_name", "table_name", "table_bytes", F.col("rank").cast("int"))


def database_uncompressed_size(spark: SparkSession, data_dir: str, deny_list=None) -> DataFrame:
    """Estimated uncompressed size of every catalog database, flagging unreadable ones."""
    t = inputs(spark, data_dir)
    databases = t.database_catalog.select(*DB_KEY).distinct()
    deny = clean_deny_list(deny_list)
    if deny:
        databases = databases.where(~F.col("database_name").isin(*deny))
    tables = listed_tables(t.table_catalog).join(databases, DB_KEY, "left_semi")
    sizes = database_sizes(databases, tables, estimate_locations(spark, data_dir, tables), 1024**3)
    return sizes.select(
        *DB_KEY,
        "tables",
        "readable",
        F.when(F.col("readable"), F.col("size_bytes")).alias("size_bytes"),
        F.when(F.col("readable"), F.col("size_gb").cast("double")).alias("size_gb"),
    )


def reject_unreadable_databases(
    spark: SparkSession, data_dir: str, as_of: date | None = None, all_databases: bool = True, deny_list=None
) -> DataFrame:
    """Uncached in-scope databases that cannot be sized because a listed table is unreadable."""
    t = inputs(spark, data_dir)
    p = params_for(t, as_of)
    scope = select_scope(t.accounts, t.scope_list, t.database_catalog, all_databases, deny_list)
    todo = uncached(active_scope(scope, current_storage(t.storage_history), p.as_of), t.ratio_cache)
    tables = listed_tables(t.table_catalog).join(todo, DB_KEY, "left_semi")
    readable = location_sizes(spark, data_dir, distinct_locations(tables), n=0)
    return unreadable_databases(tables, readable)


# Reference SQL (DuckDB).  The user tables of the data folder are tenant_contacts
# and sensor_readings; every other catalog location is unreadable.


def _cell(expr: str) -> str:
    return f"coalesce(CAST(to_json({expr}) AS VARCHAR), '')"


_TENANT_TEXT = (
    "replace('[' || concat_ws(',', "
    + ", ".join(_cell(c) for c in ["contact_id", "full_name", "email", "notes", "is_active", "score", "tags", "address", "balance", "created"])
    + ") || ']', 'undefined', '')"
)
_SENSOR_TEXT = (
    "replace('[' || concat_ws(',', "
    + ", ".join(_cell(c) for c in ["reading_id", "device_code", "read_at", "value", "unit", "flags"])
    + ", coalesce('\"' || to_base64(raw) || '\"', '')) || ']', 'undefined', '')"
)
_TENANT_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST" for c in ["contact_id", "full_name", "email", "notes", "is_active", "score", "tags", "address", "balance", "created"]
)
_SENSOR_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ["reading_id", "device_code", "read_at", "value", "unit", "flags", "raw"])

LOCATION_ESTIMATES_SQL = f"""est AS (
  SELECT location, total_rows, sample_rows, sample_chars,
         CASE WHEN sample_rows > 0 THEN CAST((2 * CAST(sample_chars AS HUGEINT) * total_rows + sample_rows) // (2 * sample_rows) AS DOUBLE) END AS table_bytes
  FROM (
    SELECT 'tenant_contacts' AS location, (SELECT count(*) FROM tenant_contacts) AS total_rows,
           count(*) AS sample_rows, sum(length(txt) - 1) AS sample_chars
    FROM (SELECT {_TENANT_TEXT} AS txt FROM tenant_contacts ORDER BY {_TENANT_ORDER} LIMIT 1000)
    UNION ALL
    SELECT 'sensor_readings', (SELECT count(*) FROM sensor_readings), count(*), sum(length(txt) - 1)
    FROM (SELECT {_SENSOR_TEXT} AS txt FROM sensor_readings ORDER BY {_SENSOR_ORDER} LIMIT 1000)
  )
  WHERE location IN (SELECT location FROM table_catalog)
)"""

_READABLE = "location IN ('tenant_contacts', 'sensor_readings')"

ESTIMATE_TABLE_SIZE_SQL = f"""WITH {LOCATION_ESTIMATES_SQL}
SELECT location, total_rows, sample_rows, CAST(sample_chars AS DOUBLE) AS sample_chars, table_bytes FROM est"""

TABLE_ROW_COUNTS_SQL = f"""WITH {LOCATION_ESTIMATES_SQL}
SELECT c.location, {_READABLE.replace('location', 'c.location')} AS readable, any_value(e.total_rows) AS total_rows, count(*) AS listed
FROM table_catalog c LEFT JOIN est e ON e.location = c.location GROUP BY c.location"""

DATABASE_UNCOMPRESSED_SIZE_SQL = f"""WITH {LOCATION_ESTIMATES_SQL},
dbs AS (SELECT DISTINCT account_key, database_name FROM database_catalog),
t AS (
  SELECT c.account_key, c.table_catalog AS database_name, c.location, e.table_bytes, {_READABLE.replace('location', 'c.location')} AS readable
  FROM table_catalog c LEFT JOIN est e ON e.location = c.location
  WHERE c.table_schema <> 'INFORMATION_SCHEMA'
),
a AS (SELECT account_key, database_name, count(*) AS tables, bool_and(readable) AS readable, sum(table_bytes) AS bytes FROM t GROUP BY ALL)
SELECT d.account_key, d.database_name, coalesce(a.tables, 0) AS tables, coalesce(a.readable, true) AS readable,
       CASE WHEN coalesce(a.readable, true) THEN coalesce(a.bytes, 0) END AS size_bytes,
       CASE WHEN coalesce(a.readable, true) THEN CAST({half_up_sql('coalesce(a.bytes, 0)', str(GB))} AS DOUBLE) END AS size_gb
FROM dbs d LEFT JOIN a USING (account_key, database_name)"""

REJECT_UNREADABLE_DATABASES_SQL = f"""WITH {DEFAULT_PARAMS_SQL},
todo AS (
  SELECT DISTINCT account_key, database_name FROM database_catalog
  WHERE account_key IN (SELECT account_key FROM accounts)
    AND account_key IN (SELECT s.account_key FROM storage_history s, p WHERE s.usage_date = p.as_of)
    AND NOT EXISTS (SELECT 1 FROM ratio_cache r WHERE r.account_key = database_catalog.account_key AND r.database_name = database_catalog.database_name)
)
SELECT c.account_key, c.table_catalog AS database_name, count(*) AS bad_tables, min(c.location) AS first_bad_location
FROM table_catalog c JOIN todo ON todo.account_key = c.account_key AND todo.database_name = c.table_catalog
WHERE c.table_schema <> 'INFORMATION_SCHEMA' AND NOT ({_READABLE.replace('location', 'c.location')})
GROUP BY ALL"""

TABLE_SIZE_RANKING_SQL = f"""WITH {LOCATION_ESTIMATES_SQL}
SELECT c.account_key, c.table_id, c.table_catalog AS database_name, c.table_name, e.table_bytes,
       CAST(rank() OVER (PARTITION BY c.account_key, c.table_catalog ORDER BY e.table_bytes DESC) AS INTEGER) AS rank
FROM table_catalog c JOIN est e ON e.location = c.location
WHERE c.table_schema <> 'INFORMATION_SCHEMA'"""

SAMPLE_ROWS_SQL = f"""SELECT * FROM tenant_contacts ORDER BY {_TENANT_ORDER} LIMIT 1000"""
