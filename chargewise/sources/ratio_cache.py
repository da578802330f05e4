"""The compression-ratio cache: an append-only table of measured ratios.

Entries are never changed once written.  The *effective* ratio of a key is
the first one saved (earliest ``measured_at``; on a tie the smaller ratio,
nulls last).  A measurement run appends new rows to its own folder; readers
union the seed table with everything appended since.  Appending never reads
and overwrites the same path, so a failed write cannot empty the cache.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.schemas import RATIO_CACHE, RATIO_CACHE_APPEND

DB_KEY = ["account_key", "database_name"]
CACHE_COLUMNS = [f.name for f in RATIO_CACHE.fields]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    return _exists(spark, path)


def effective_ratios(cache_rows: DataFrame) -> DataFrame:
    """One row per key: the first saved entry, plus ``copies`` = rows of the key.

    Picked with one grouped ``min`` over a struct ordered by priority, so the
    pick is a single aggregate with map-side partial results.
    """
    first = F.min(
        F.struct(
            F.col("measured_at").alias("measured_at"),
            F.col("ratio").isNull().alias("ratio_missing"),
            F.col("ratio").alias("ratio"),
            F.col("ratio_status").alias("ratio_status"),
        )
    ).alias("first")
    return cache_rows.groupBy(*DB_KEY).agg(first, F.count(F.lit(1)).alias("copies")).select(
        *DB_KEY,
        F.col("first.ratio").alias("ratio"),
        F.col("first.ratio_status").alias("ratio_status"),
        F.col("first.measured_at").alias("measured_at"),
        "copies",
    )


class RatioCache:
    """A seed cache table plus an append-only folder of rows saved since.

    ``seed`` may be None for an empty cache; ``append_dir`` is where this
    cache saves new rows (a folder in shared storage).
    """

    def __init__(self, spark: SparkSession, seed: DataFrame | None, append_dir: str):
        self.spark = spark
        self.seed = seed
        self.append_dir = append_dir.rstrip("/")

    def appended(self) -> DataFrame:
        if _exists(self.spark, self.append_dir):
            return self.spark.read.schema(RATIO_CACHE).parquet(self.append_dir)
        return self.spark.createDataFrame([], RATIO_CACHE)

    def rows(self) -> DataFrame:
        """Every cache row ever saved (seed and appended), read fresh."""
        appended = self.appended()
        if self.seed is None:
            return appended
        return self.seed.select(*CACHE_COLUMNS).unionByName(appended)

    def effective(self) -> DataFrame:
        return effective_ratios(self.rows())

    def append(self, new_rows: DataFrame, run_tag: str | Column = "", measured_at: datetime | None = None) -> None:
        """Save new entries; keys already present are skipped, existing rows never change.

        ``new_rows`` has the cache key, ``ratio`` and ``ratio_status``, and
        optionally ``size_gb`` and ``compressed_gb``, which are kept beside
        the entry together with ``run_tag`` (one for all rows, or a column) so a run can list what it saved.
        One call is one Spark job: its files appear together on commit, so an
        interrupted append saves nothing.
        """
        stamp = (measured_at or datetime.now(timezone.utc).replace(tzinfo=None)).isoformat(sep=" ")
        fresh = new_rows.join(self.rows().select(*DB_KEY).distinct(), DB_KEY, "left_anti")
        cols = set(new_rows.columns)
        (
            fresh.select(
                *DB_KEY,
                F.col("ratio").cast("decimal(18,2)").alias("ratio"),
                F.col("ratio_status"),
                F.lit(stamp).cast("timestamp_ntz").alias("measured_at"),
                (F.col("size_gb") if "size_gb" in cols else F.lit(None)).cast("decimal(18,2)").alias("size_gb"),
                (F.col("compressed_gb") if "compressed_gb" in cols else F.lit(None)).cast("decimal(18,2)").alias("compressed_gb"),
                F.lit(run_tag).alias("run_tag"),
            )
            .write.mode("append")
            .parquet(self.append_dir)
        )

    def saved_by(self, run_tag: str) -> DataFrame:
        """Rows this cache saved under ``run_tag``, with their sizes."""
        if not _exists(self.spark, self.append_dir):
            return self.spark.createDataFrame([], RATIO_CACHE_APPEND).drop("run_tag")
        rows = self.spark.read.schema(RATIO_CACHE_APPEND).parquet(self.append_dir)
        return rows.where(F.col("run_tag") == F.lit(run_tag)).drop("run_tag")
