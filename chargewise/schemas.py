"""Declared schemas of the input tables and of the report.

Inputs are always read with these schemas, never inferred, so a file whose
columns drift fails loudly at read time instead of producing wrong sums.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
CREDITS = DecimalType(28, 9)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _struct(
    ("account_key", StringType()),
    ("account_id", StringType()),
    ("cloud", StringType()),
    ("created_on", TimestampNTZType()),
)

REPORT_RUNS = _struct(
    ("run_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("period_mode", StringType()),
    ("date_from", StringType()),
    ("date_to", StringType()),
    ("all_databases", StringType()),
    ("deny_list", StringType()),
)

DATABASE_CATALOG = _struct(
    ("account_key", StringType()),
    ("database_id", LongType()),
    ("database_name", StringType()),
    ("database_owner", StringType()),
    ("created", TimestampNTZType()),
    ("deleted", TimestampNTZType()),
    ("comment", StringType()),
)

SCOPE_LIST = _struct(
    ("account_key", StringType()),
    ("database_name", StringType()),
)

TABLE_CATALOG = _struct(
    ("account_key", StringType()),
    ("table_id", LongType()),
    ("table_catalog", StringType()),
    ("table_schema", StringType()),
    ("table_name", StringType()),
    ("table_type", StringType()),
    ("location", StringType()),
    ("created", TimestampNTZType()),
)

STORAGE_HISTORY = _struct(
    ("account_key", StringType()),
    ("database_id", LongType()),
    ("database_name", StringType()),
    ("usage_date", DateType()),
    ("average_database_bytes", LongType()),
    ("average_failsafe_bytes", LongType()),
    ("loaded_at", TimestampNTZType()),
)

WAREHOUSE_METERING = _struct(
    ("account_key", StringType()),
    ("warehouse_id", LongType()),
    ("warehouse_name", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("credits_used", CREDITS),
    ("credits_used_cloud_services", CREDITS),
    ("loaded_at", TimestampNTZType()),
)

RATIO_CACHE = _struct(
    ("account_key", StringType()),
    ("database_name", StringType()),
    ("ratio", MONEY),
    ("ratio_status", StringType()),
    ("measured_at", TimestampNTZType()),
)

# What a measurement run appends: cache columns plus the sizes behind the ratio.
RATIO_CACHE_APPEND = _struct(
    *[(f.name, f.dataType) for f in RATIO_CACHE.fields],
    ("size_gb", MONEY),
    ("compressed_gb", MONEY),
    ("run_tag", StringType()),
)

RATIO_FILES = _struct(
    ("host", StringType()),
    ("file_name", StringType()),
    ("saved_at", TimestampNTZType()),
    ("content", StringType()),
)

SIZE_LOG = _struct(
    ("location", StringType()),
    ("measured_at", TimestampNTZType()),
    ("total_rows", LongType()),
    ("sample_rows", LongType()),
    ("sample_chars", LongType()),
    ("error", StringType()),
)

CREDIT_BUDGETS = _struct(
    ("budget_id", LongType()),
    ("account_key", StringType()),
    ("warehouse_name", StringType()),
    ("valid_from", DateType()),
    ("monthly_credits", MONEY),
    ("set_at", TimestampNTZType()),
)

INPUT_SCHEMAS = {
    "accounts": ACCOUNTS,
    "report_runs": REPORT_RUNS,
    "database_catalog": DATABASE_CATALOG,
    "scope_list": SCOPE_LIST,
    "table_catalog": TABLE_CATALOG,
    "storage_history": STORAGE_HISTORY,
    "warehouse_metering": WAREHOUSE_METERING,
    "ratio_cache": RATIO_CACHE,
    "ratio_files": RATIO_FILES,
    "size_log": SIZE_LOG,
    "credit_budgets": CREDIT_BUDGETS,
}

# The priced report, in report order.
REPORT = _struct(
    ("report_date", DateType()),
    ("account_id", StringType()),
    ("customer", StringType()),
    ("account_type", StringType()),
    ("database_name", StringType()),
    ("avg_daily_uncompressed_gb", DoubleType()),
    ("avg_daily_storage_gb", MONEY),
    ("spm_credits", MONEY),
    ("int_credits", MONEY),
    ("cost", MONEY),
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]

# Rows appended to the ratio cache by a measurement run.
MEASURED_RATIOS = _struct(
    ("account_key", StringType()),
    ("database_name", StringType()),
    ("size_gb", DoubleType()),
    ("compressed_gb", MONEY),
    ("ratio", DoubleType()),
    ("ratio_status", StringType()),
)

# Per-location sizing result, persisted between batches.
LOCATION_SIZES = _struct(
    ("location", StringType()),
    ("readable", BooleanType()),
    ("total_rows", LongType()),
    ("sample_rows", LongType()),
    ("sample_chars", LongType()),
    ("error", StringType()),
)

# Size of each file of a user table, kept between runs.
FILE_SIZES = _struct(
    ("path", StringType()),
    ("modified", TimestampType()),
    ("length", LongType()),
    ("total_rows", LongType()),
    ("table_bytes", LongType()),
)

# Storage of a database and day with the time during which it was the latest known.
STORAGE_VERSIONS = _struct(
    *[(f.name, f.dataType) for f in STORAGE_HISTORY.fields if f.name != "loaded_at"],
    ("known_from", TimestampNTZType()),
    ("known_to", TimestampNTZType()),
)

# Sketches of the warehouses in use.
WAREHOUSE_SKETCHES = _struct(
    ("account_key", StringType()),
    ("day", DateType()),
    ("warehouses", BinaryType()),
)
