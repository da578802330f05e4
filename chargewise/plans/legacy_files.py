"""Legacy JSON ratio files: importing them into the cache and exporting the cache back.

A legacy file holds one JSON object per account, mapping
``<Environment>_<Region>_<database_name>`` to a ratio, and is named
``dbratiofile<Environment>_<Region>``.  Files are parsed with Spark's
variant type on the executors; only one small file per account is ever
assembled in a single task when exporting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.naming import cache_key, cache_prefix, ratio_file_name
from chargewise.functions.numeric import round_money
from chargewise.plans.common import inputs
from chargewise.session import new_run_dir, new_state_dir
from chargewise.sources.ratio_cache import RatioCache, effective_ratios, path_exists

DB_KEY = ["account_key", "database_name"]
NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def parse_ratio_files(ratio_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into parsed ``(host, file_name, saved_at, key, value)`` entries and rejected files."""
    files = ratio_files.distinct().withColumn("doc", F.try_parse_json(F.col("content")))
    kind = F.schema_of_variant(F.col("doc"))
    is_object = F.col("doc").isNotNull() & kind.startswith("OBJECT")
    rejected = files.where(~is_object).select("host", "file_name", "saved_at", F.lit("not_a_json_object").alias("reason"))
    entries = files.where(is_object).select(
        "host",
        "file_name",
        "saved_at",
        F.explode(F.col("doc").cast("map<string,variant>")).alias("key", "value"),
    )
    return entries, rejected


def imported_ratios(ratio_files: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cache rows from legacy files (latest file wins, then the larger ratio), and rejected files."""
    entries, rejected = parse_ratio_files(ratio_files)
    value_kind = F.schema_of_variant(F.col("value"))
    numeric = F.regexp_extract(value_kind, r"^([A-Z]+)", 1).isin(*NUMERIC_KINDS)
    parts = F.split(F.col("key"), "_", 3)
    typed = entries.where(numeric).select(
        "saved_at",
        F.concat(F.element_at(parts, 1), F.lit("_"), F.try_element_at(parts, F.lit(2))).alias("prefix"),
        F.try_element_at(parts, F.lit(3)).alias("database_name"),
        round_money(F.try_variant_get(F.col("value"), "$", "decimal(38,20)")).alias("ratio"),
    ).where(F.col("database_name").isNotNull() & F.col("ratio").isNotNull())
    keyed = accounts.select("account_key", cache_prefix(F.col("account_key")).alias("prefix")).join(typed, "prefix")
    best = keyed.groupBy(*DB_KEY).agg(F.max(F.struct("saved_at", "ratio")).alias("best"))
    rows = best.select(*DB_KEY, F.col("best.ratio").alias("ratio"), F.lit("imported").alias("ratio_status"))
    return rows, rejected


def import_ratio_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Turn legacy ratio files into cache rows; rejected files are written, new keys appended."""
    t = inputs(spark, data_dir)
    state_dir = state_dir or new_state_dir(spark, "import_ratio_files")
    rows, rejected = imported_ratios(t.ratio_files, t.accounts)
    run_dir = new_run_dir(state_dir)
    rejected.write.parquet(f"{run_dir}/rejected_files")
    rows.write.parquet(f"{run_dir}/imported")
    rows = spark.read.parquet(f"{run_dir}/imported")
    RatioCache(spark, t.ratio_cache, f"{state_dir}/ratio_cache").append(rows, run_tag="import")
    return rows


def has_file_name(account_key) -> Column:
    """Whether an account's key has the region that its file name needs."""
    return ratio_file_name(account_key).isNotNull() & cache_prefix(account_key).isNotNull()


def _entries(cache_rows: DataFrame) -> DataFrame:
    """Legacy keys and ratios of the effective cache (non-null ratios), with the file that holds them."""
    effective = effective_ratios(cache_rows).where(F.col("ratio").isNotNull() & has_file_name(F.col("account_key")))
    return effective.select(
        "account_key",
        ratio_file_name(F.col("account_key")).alias("file_name"),
        cache_key("account_key", "database_name").alias("key"),
        F.col("ratio").cast("decimal(18,2)").alias("ratio"),
    )


def _documents(entries: DataFrame, *keys: str) -> DataFrame:
    """The entries of each group as one JSON object."""
    pairs = F.map_from_entries(F.collect_list(F.struct("key", "ratio")))
    return entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("entries"), F.to_json(pairs).alias("content"))


def exported_files(cache_rows: DataFrame) -> DataFrame:
    """One legacy JSON document per account."""
    return _documents(_entries(cache_rows), "account_key", "file_name")


def shared_files(cache_rows: DataFrame) -> DataFrame:
    """One legacy JSON document per file.

    Accounts that differ only after the region share a file; where they share a
    database name too, the ratio of the first account counts.
    """
    entries = _entries(cache_rows).groupBy("file_name", "key").agg(F.min_by("ratio", "account_key").alias("ratio"))
    return _documents(entries, "file_name")


def export_ratio_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Write the effective cache as legacy JSON files; returns one row per account with its document.

    Accounts whose key has no region can't have a file; they are listed with a reason.
    """
    t = inputs(spark, data_dir)
    state_dir = new_run_dir(state_dir or new_state_dir(spark, "export_ratio_files"))
    unnamed = t.ratio_cache.where(~has_file_name(F.col("account_key"))).select("account_key").distinct()
    unnamed.withColumn("reason", F.lit("no_region_in_account_key")).write.parquet(f"{state_dir}/rejected_accounts")
    exported_files(t.ratio_cache).write.parquet(f"{state_dir}/accounts_table")
    shared_files(t.ratio_cache).write.parquet(f"{state_dir}/files_table")
    files = spark.read.parquet(f"{state_dir}/files_table")
    parts = f"{state_dir}/parts"
    files.select("file_name", "content").repartition("file_name").write.partitionBy("file_name").text(parts)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for row in files.select("file_name").collect():
        name = row["file_name"]
        if name is None or not path_exists(spark, f"{parts}/file_name={name}"):
            continue
        src_dir = jvm.org.apache.hadoop.fs.Path(f"{parts}/file_name={name}")
        fs = src_dir.getFileSystem(conf)
        written = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
        if written:
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{state_dir}/files"))
            fs.rename(written[0], jvm.org.apache.hadoop.fs.Path(f"{state_dir}/files/{name}"))
    return spark.read.parquet(f"{state_dir}/accounts_table")
