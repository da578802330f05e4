"""Tables kept as numbered versions in shared storage.

A merge writes the next version next to the previous ones and becomes
visible only once its commit marker is written; readers take the highest
committed version.  A run that stops before the marker leaves the previous
version current (its partial folder is never read), so it can simply be
rerun.  Old versions stay in place as history.  (On a lakehouse table
format the same jobs would use ``MERGE INTO``; these files keep them
runnable on plain Parquet in any shared file system.)
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_MARKER = "_COMMITTED"
#: Files that one batch writes for a month at most, however many tasks it has.
FILES_PER_MONTH = 16


class VersionedTable:
    """A folder of ``v<number>-<attempt>`` versions; each holds ``data`` and optional ``meta``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _current(self) -> tuple[int, str] | None:
        root, fs = self._hadoop(self.path)
        if not fs.exists(root):
            return None
        best = None
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            number = name[1:].split("-", 1)[0]
            if not (name.startswith("v") and number.isdigit()):
                continue
            marker, _ = self._hadoop(f"{self.path}/{name}/{COMMIT_MARKER}")
            if fs.exists(marker) and (best is None or int(number) > best[0]):
                best = (int(number), f"{self.path}/{name}")
        return best

    def current_version(self) -> int | None:
        current = self._current()
        return None if current is None else current[0]

    def current_data_path(self) -> str | None:
        """Folder of the current version's rows, or None before the first commit."""
        current = self._current()
        return None if current is None else f"{current[1]}/data"

    def read(self) -> DataFrame:
        """The current version's rows (empty before the first commit)."""
        current = self._current()
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{current[1]}/data")

    def meta(self) -> dict:
        """Key/value metadata committed with the current version."""
        current = self._current()
        if current is None:
            return {}
        meta_path = f"{current[1]}/meta"
        p, fs = self._hadoop(meta_path)
        if not fs.exists(p):
            return {}
        return {r["key"]: r["value"] for r in self.spark.read.parquet(meta_path).collect()}

    def commit(self, data: DataFrame, meta: dict | None = None) -> int:
        """Write ``data`` (and ``meta``) as the next version and mark it committed."""
        current = self._current()
        version = 1 if current is None else current[0] + 1
        folder = f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        data.select(*[f.name for f in self.schema.fields]).write.parquet(f"{folder}/data")
        if meta:
            self.spark.createDataFrame([(k, str(v)) for k, v in meta.items()], "key string, value string").write.parquet(
                f"{folder}/meta"
            )
        marker, fs = self._hadoop(f"{folder}/{COMMIT_MARKER}")
        fs.create(marker, False).close()
        return version


class MonthlyVersionedTable:
    """A table split by calendar month of a date column; each month is a :class:`VersionedTable`.

    A merge rewrites only the months its rows fall in, so its cost follows the
    batch rather than the whole table, and a restatement of an old day
    rewrites that day's month alone.  Each month's version records the last
    batch merged into it, so a replayed batch skips months it already
    reached and finishes the rest.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, date_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.date_column = date_column

    def _month(self):
        return F.coalesce(F.date_format(F.col(self.date_column), "yyyy-MM"), F.lit("none"))

    def _table(self, month: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/month={month}", self.schema)

    def months(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        return sorted(name.split("=", 1)[1] for name in names if name.startswith("month="))

    def batch_ids(self) -> dict[str, int]:
        """The last batch id merged into each month that has one."""
        ids = {}
        for month in self.months():
            done = self._table(month).meta().get("batch_id")
            if done is not None:
                ids[month] = int(done)
        return ids

    def read(self) -> DataFrame:
        """Current rows of every month (empty before the first merge)."""
        paths = [p for p in (self._table(m).current_data_path() for m in self.months()) if p]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int | None = None) -> None:
        """Fold ``batch`` into each month it touches: ``combine(current rows + batch rows)``.

        The batch is written once, split by month, so it isn't computed again for
        every month.  Without a ``batch_id`` all months are merged, which suits a
        ``combine`` that gives the same rows when a batch is merged twice.
        """
        staged = f"{self.path}/staged-{uuid.uuid4().hex[:12]}"
        tagged = batch.select(*[f.name for f in self.schema.fields]).withColumn("_month", self._month())
        share = F.pmod(F.xxhash64(*self.schema.fieldNames()), F.lit(FILES_PER_MONTH))
        tagged.repartition("_month", share).write.partitionBy("_month").parquet(staged)
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        for name in sorted(name for name in names if name.startswith("_month=")):
            table = self._table(name.split("=", 1)[1])
            done = table.meta().get("batch_id")
            if batch_id is not None and done is not None and int(done) >= batch_id:
                continue
            rows = self.spark.read.schema(self.schema).parquet(f"{staged}/{name}")
            table.commit(combine(table.read().unionByName(rows)), None if batch_id is None else {"batch_id": batch_id})
        fs.delete(folder, True)


class LoadMark:
    """The load time up to which a job has taken in a feed; moved once everything before it is stored."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, StructType.fromDDL("loaded_until timestamp_ntz"))

    def get(self) -> datetime | None:
        row = self.table.read().first()
        return None if row is None else row["loaded_until"]

    def set(self, loaded_until: datetime) -> None:
        self.table.commit(self.table.spark.createDataFrame([(loaded_until,)], self.table.schema))
