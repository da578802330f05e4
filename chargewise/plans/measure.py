"""Measuring compression ratios for databases missing from the cache.

The run is split so that an interruption at any point can be resumed:

1. *Plan*: the as-of snapshot, then one table of the databases to measure
   with their listed tables (and those the catalog cannot list), are written
   once to the run's state folder, so later steps never recompute scope.
2. *Batches*: databases are split into hash buckets of whole databases.  For
   each bucket, the table locations not yet sized are sized (each location
   once per run, whatever bucket needs it first) and appended to a location
   table, at most a fixed number of locations per job; then the bucket's
   ratios are appended to the cache in one job.
3. A restart with the same state folder reuses the plan and the sized
   locations, and the cache append skips keys already saved, so no database
   is measured twice and no partial database is ever saved.  Locations that
   could not be read are tried once more by every restart.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.operators.ratios import ratio_from_sizes, unreadable_databases
from chargewise.operators.scope import scope_tables, select_scope, uncached
from chargewise.operators.sizing import database_sizes, distinct_locations, location_chunks, location_sizes, with_table_bytes
from chargewise.operators.storage import current_storage, snapshot_storage
from chargewise.schemas import LOCATION_SIZES
from chargewise.settings import ReportParams
from chargewise.sources.ratio_cache import RatioCache, path_exists
from chargewise.sources.tables import Tables

DB_KEY = ["account_key", "database_name"]


class MeasurementStopped(RuntimeError):
    """Raised when a run is asked to stop after a number of batches."""


@dataclass
class Measurement:
    """Outcome of a measurement run: saved ratios and rejected databases."""

    ratios: DataFrame
    rejects: DataFrame
    state_dir: str


def _bucket(batches: int):
    return F.pmod(F.xxhash64(*DB_KEY), F.lit(batches)).cast("int")


def measure_ratios(
    spark: SparkSession,
    tables: Tables,
    params: ReportParams,
    cache: RatioCache,
    state_dir: str,
    batches: int = 1,
    run_tag: str | None = None,
    stop_after: int | None = None,
) -> Measurement:
    """Measure every in-scope, uncached database and append its ratio to ``cache``."""
    run_tag = run_tag or state_dir
    plan_dir = _completed_plan(spark, state_dir)
    if plan_dir is None:
        plan_dir = f"{state_dir}/plan-{uuid.uuid4().hex[:8]}"
        _write_plan(spark, tables, params, cache, plan_dir, batches)
    plan = spark.read.parquet(f"{plan_dir}/plan")
    snapshot = spark.read.parquet(f"{plan_dir}/snapshot")
    sizes_dir = f"{state_dir}/location_sizes"
    done = {r["location"] for r in _location_estimates(spark, sizes_dir).where("readable").select("location").collect()}

    for b in range(batches):
        if stop_after is not None and b >= stop_after:
            raise MeasurementStopped(f"stopped after {stop_after} of {batches} batches")
        batch = plan.where((F.col("bucket") == b) & F.col("in_catalog")).join(cache.rows().select(*DB_KEY), DB_KEY, "left_anti")
        batch_dbs = batch.select(*DB_KEY).distinct()
        batch_tables = batch.where(F.col("location").isNotNull()).select(*DB_KEY, "table_id", "location")
        needed = set(distinct_locations(batch_tables)) - done
        for chunk in location_chunks(needed):
            location_sizes(spark, tables.data_dir, chunk).write.mode("append").parquet(sizes_dir)
        done |= needed
        sizes = database_sizes(batch_dbs, batch_tables, _location_estimates(spark, sizes_dir), params.unit_bytes)
        ratios = ratio_from_sizes(sizes.where(F.col("readable")), snapshot)
        cache.append(ratios, run_tag=run_tag)

    return Measurement(
        ratios=cache.saved_by(run_tag).select(
            *DB_KEY,
            F.col("size_gb").cast("double").alias("size_gb"),
            "compressed_gb",
            F.col("ratio").cast("double").alias("ratio"),
            "ratio_status",
        ),
        rejects=_rejects(plan, _location_estimates(spark, sizes_dir)),
        state_dir=state_dir,
    )


def _completed_plan(spark: SparkSession, state_dir: str) -> str | None:
    """The plan folder of an earlier attempt of this run whose writes all committed, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("plan-") and path_exists(spark, f"{state_dir}/{name}/plan/_SUCCESS"):
            return f"{state_dir}/{name}"
    return None


def _write_plan(
    spark: SparkSession, tables: Tables, params: ReportParams, cache: RatioCache, plan_dir: str, batches: int
) -> None:
    """Persist the as-of snapshot, then one table of databases to measure with their listed tables.

    The plan table is written last; its commit marker marks the plan complete.
    """
    snapshot_storage(current_storage(tables.storage_history), params.as_of, params.unit_bytes).write.parquet(
        f"{plan_dir}/snapshot"
    )
    snapshot = spark.read.parquet(f"{plan_dir}/snapshot")
    scope = select_scope(tables.accounts, tables.scope_list, tables.database_catalog, params.all_databases, params.deny_list)
    active = scope.join(snapshot.select("account_key").distinct(), "account_key", "left_semi")
    todo = uncached(active, cache.rows())
    known = tables.database_catalog.select(*DB_KEY).distinct().withColumn("in_catalog", F.lit(True))
    listed = scope_tables(todo, tables.table_catalog).select(*DB_KEY, "table_id", "location")
    (
        todo.join(known, DB_KEY, "left")
        .withColumn("in_catalog", F.coalesce(F.col("in_catalog"), F.lit(False)))
        .join(listed, DB_KEY, "left")
        .withColumn("bucket", _bucket(batches))
        .write.parquet(f"{plan_dir}/plan")
    )


def _location_estimates(spark: SparkSession, sizes_dir: str) -> DataFrame:
    """One row per location tried so far; a successful try counts more than a failed one."""
    if not path_exists(spark, sizes_dir):
        return with_table_bytes(spark.createDataFrame([], LOCATION_SIZES))
    best = F.max(F.struct("readable", "total_rows", "sample_rows", "sample_chars", "error")).alias("best")
    return with_table_bytes(spark.read.schema(LOCATION_SIZES).parquet(sizes_dir).groupBy("location").agg(best).select("location", "best.*"))


def _rejects(plan: DataFrame, estimates: DataFrame) -> DataFrame:
    """Databases of the plan that have no ratio: the catalog doesn't list them, or a table can't be read."""
    unlisted = plan.where(~F.col("in_catalog")).select(
        *DB_KEY,
        F.lit("not_in_catalog").alias("reason"),
        F.lit(None).cast("long").alias("bad_tables"),
        F.lit(None).cast("string").alias("first_bad_location"),
    )
    listed = plan.where(F.col("in_catalog") & F.col("location").isNotNull())
    unreadable = unreadable_databases(listed, estimates).withColumn("reason", F.lit("unreadable_table"))
    return unlisted.distinct().unionByName(unreadable)
