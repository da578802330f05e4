"""Uncompressed size of user tables, estimated from their row text.

A table's size is its mean row-text length over a sample times its exact
row count.  Each distinct location is sized once, however many catalog
entries share it.  Every table needs its own scan (schemas differ), so each
location becomes a small plan that reduces to one row; the plans of up to
``LOCATIONS_PER_JOB`` locations are unioned into one job, so no plan grows
with the catalog, and only the location strings are ever collected on the
driver.  More locations are sized chunk by chunk into a folder in shared
storage and read back as one table.

The repeatable sample is the first ``n`` rows in ascending order of all
columns.  Every partition keeps its first ``n`` rows, groups of partitions
reduce them again, and one task takes the first ``n`` of the groups' rows, so
the table is never sorted or shuffled as a whole and no task receives rows from
every partition.  The row text is rendered for the ``n`` kept rows only.
"""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, MapType, StructField, StructType, VariantType

from chargewise.functions.numeric import GB, round_quotient
from chargewise.functions.rowtext import row_text_length
from chargewise.schemas import LOCATION_SIZES
from chargewise.session import new_state_dir
from chargewise.sources.read_faults import repeat_if_cluster_fails, table_fault
from chargewise.sources.user_tables import open_user_table

SAMPLE_ROWS = 1000
# Locations sized by one Spark job: bounds the size of each unioned plan.
LOCATIONS_PER_JOB = 200
# Row budget of the random-sample estimate; tables up to this size are read whole.
RANDOM_SAMPLE_TARGET = 20000
# Groups of partitions that reduce their first rows before the last task sees them.
SCAN_GROUPS = 256
DB_KEY = ["account_key", "database_name"]


def distinct_locations(table_catalog: DataFrame) -> list[str]:
    """Distinct catalog locations (the only values the sizing jobs collect)."""
    return sorted(r["location"] for r in table_catalog.select("location").distinct().collect() if r["location"] is not None)


def _contains_map(dtype) -> bool:
    if isinstance(dtype, (MapType, VariantType)):
        return True
    if isinstance(dtype, StructType):
        return any(_contains_map(f.dataType) for f in dtype.fields)
    element = getattr(dtype, "elementType", None)
    return element is not None and _contains_map(element)


def orderable(field: StructField) -> Column:
    """The field's column, or its JSON text if its values can't be compared."""
    column = F.col(f"`{field.name}`")
    return F.to_json(F.to_variant_object(column)) if _contains_map(field.dataType) else column


def ordering_columns(schema: StructType) -> list[Column]:
    """All columns ascending, nulls first; unorderable values order by their JSON text."""
    return [orderable(field).asc_nulls_first() for field in schema.fields]


def _grouped_first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows, by way of groups of partitions.

    Spark cuts each partition to its first rows before the shuffle to the groups
    if ``n`` is at most ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    Larger samples go from the partitions straight to the last task.
    """
    order = ordering_columns(df.schema)
    if n <= int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        place = F.row_number().over(Window.partitionBy("_scan_group").orderBy(*order))
        grouped = df.withColumn("_scan_group", F.pmod(F.spark_partition_id(), F.lit(SCAN_GROUPS)))
        df = grouped.withColumn("_place", place).where(F.col("_place") <= n).drop("_scan_group", "_place")
    return df.orderBy(*order).limit(n)


def first_rows(df: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    """The first ``n`` rows in ascending order of all columns.

    If there are no more partitions than groups, each is a group of its own, and
    Spark's top-n does the same without sorting them.  Otherwise the first column alone
    tells the largest value that the sample can hold there; rows beyond it are dropped
    before whole rows are sorted.
    """
    if df.rdd.getNumPartitions() <= SCAN_GROUPS:
        return df.orderBy(*ordering_columns(df.schema)).limit(n)
    first = df.schema.fields[0]
    if isinstance(first.dataType, AtomicType) and not _contains_map(first.dataType):
        value = F.col(f"`{first.name}`")
        last = _grouped_first_rows(df.select(value), n).agg(F.max(value)).scalar()
        df = df.where(value.isNull() | (value <= last))
    return _grouped_first_rows(df, n)


def _stats_branches(df: DataFrame, location: str, n: int) -> DataFrame:
    loc = F.lit(location).alias("location")
    counted = df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        loc, "total_rows", F.lit(None).cast("long").alias("sample_rows"), F.lit(None).cast("long").alias("sample_chars")
    )
    if n <= 0:
        return counted
    sampled = (
        first_rows(df, n)
        .select(row_text_length(df.schema).alias("chars"))
        .agg(F.count(F.lit(1)).alias("sample_rows"), F.sum(F.col("chars").cast("long")).alias("sample_chars"))
        .select(loc, F.lit(None).cast("long").alias("total_rows"), "sample_rows", "sample_chars")
    )
    return counted.unionByName(sampled)


def _unreadable_rows(spark: SparkSession, failures: dict[str, str]) -> DataFrame:
    rows = [(loc, False, None, None, None, reason) for loc, reason in sorted(failures.items())]
    return spark.createDataFrame(rows, LOCATION_SIZES)


def location_chunks(locations: Iterable[str], size: int = LOCATIONS_PER_JOB) -> list[list[str]]:
    """Distinct locations in sorted order, cut into lists of at most ``size``."""
    ordered = sorted(set(locations))
    return [ordered[i : i + size] for i in range(0, len(ordered), size)]


def location_sizes(
    spark: SparkSession,
    data_dir: str,
    locations: Iterable[str],
    n: int = SAMPLE_ROWS,
    per_job: int = LOCATIONS_PER_JOB,
    schemas: dict[str, str] | None = None,
) -> DataFrame:
    """One row per location: readable, total_rows, sample_rows, sample_chars.

    Locations are sized ``per_job`` at a time into a fresh folder below the
    checkpoint root.  If a job fails because a table that opens can't be read,
    its locations are halved until the bad ones are alone and become unreadable
    rows.  Any other failure is the cluster's: the job is repeated and, if it
    keeps failing, the error is raised and no location is written off.
    ``schemas`` gives the columns of locations whose files don't keep them.
    """
    folder = new_state_dir(spark, "location_sizes")

    def size(chunk: list[str]) -> None:
        try:
            repeat_if_cluster_fails(lambda: _chunk_sizes(spark, data_dir, chunk, n, schemas or {}).write.mode("append").parquet(folder))
        except (PySparkException, Py4JJavaError) as error:
            fault = table_fault(error)
            if fault is None:
                raise
            if len(chunk) == 1:
                _unreadable_rows(spark, {chunk[0]: f"read_failed: {fault}"}).write.mode("append").parquet(folder)
            else:
                size(chunk[: len(chunk) // 2])
                size(chunk[len(chunk) // 2 :])

    for chunk in location_chunks(locations, per_job) or [[]]:
        size(chunk)
    return spark.read.schema(LOCATION_SIZES).parquet(folder)


def _chunk_sizes(spark: SparkSession, data_dir: str, locations: list[str], n: int, schemas: dict[str, str]) -> DataFrame:
    branches, failures = [], {}
    for location in locations:
        df, reason = open_user_table(spark, data_dir, location, schemas.get(location))
        if df is None:
            failures[location] = reason
        else:
            branches.append(_stats_branches(df, location, n))
    parts = [_unreadable_rows(spark, failures)]
    if branches:
        union = branches[0]
        for b in branches[1:]:
            union = union.unionByName(b)
        parts.append(
            union.groupBy("location").agg(
                F.lit(True).alias("readable"),
                F.max("total_rows").alias("total_rows"),
                F.max("sample_rows").alias("sample_rows"),
                F.max("sample_chars").alias("sample_chars"),
                F.lit(None).cast("string").alias("error"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_table_bytes(sizes: DataFrame) -> DataFrame:
    """Add ``table_bytes`` = sample chars x total rows / sample rows, half up; null when empty."""
    est = round_quotient(
        F.col("sample_chars").cast("decimal(38,0)") * F.col("total_rows"), F.col("sample_rows"), places=0, precision=38
    )
    return sizes.withColumn("table_bytes", F.when(F.col("sample_rows") > 0, est).cast("double"))


def estimate_locations(spark: SparkSession, data_dir: str, table_catalog: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    """Size estimate of every distinct catalog location (readable or not)."""
    return with_table_bytes(location_sizes(spark, data_dir, distinct_locations(table_catalog), n))


def database_sizes(databases: DataFrame, tables: DataFrame, estimates: DataFrame, unit_bytes: int = GB) -> DataFrame:
    """Sum table estimates per database and flag databases with an unreadable table.

    ``databases`` holds the keys to report (one row each), ``tables`` the
    listed tables (``account_key, database_name, location``) and
    ``estimates`` the per-location result of :func:`estimate_locations`.
    """
    per_table = tables.select(*DB_KEY, "location").join(
        estimates.select("location", "readable", "table_bytes"), "location", "left"
    )
    per_db = per_table.groupBy(*DB_KEY).agg(
        F.count(F.lit(1)).alias("tables"),
        F.bool_and(F.coalesce(F.col("readable"), F.lit(False))).alias("readable"),
        F.sum("table_bytes").alias("table_bytes"),
    )
    size_bytes = F.when(F.col("readable"), F.coalesce(F.col("table_bytes"), F.lit(0.0)))
    return (
        databases.select(*DB_KEY)
        .join(per_db, DB_KEY, "left")
        .select(
            *DB_KEY,
            F.coalesce(F.col("tables"), F.lit(0)).cast("long").alias("tables"),
            F.coalesce(F.col("readable"), F.lit(True)).alias("readable"),
            F.when(F.col("tables").isNull(), F.lit(0.0)).otherwise(size_bytes).alias("size_bytes"),
        )
        .withColumn("size_gb", round_quotient(F.col("size_bytes").cast("decimal(38,0)"), unit_bytes))
    )
