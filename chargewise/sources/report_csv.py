"""The priced report as one CSV file with a header row.

The report is small (one row per customer database), so it is sorted on the
cluster and written by a single task into a folder created for this run;
the one part file is then given the requested file name inside that folder.
Fields with a comma, quote or line break are quoted, quotes doubled; nulls
are empty; decimals print with two places.  An empty report still writes the
header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.schemas import REPORT, REPORT_COLUMNS

# Writing quotes empty strings ("") so that an empty field stays distinct from a null (left empty).
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "dateFormat": "yyyy-MM-dd"}
# Reading maps an unquoted empty field to null; a quoted "" is read as a marker, then as "".
_EMPTY_MARKER = "\u0001"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY_MARKER,
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}
REPORT_FILE = "report.csv"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_csv(spark: SparkSession, report: DataFrame, folder: str, file_name: str = REPORT_FILE, names: dict[str, str] | None = None) -> str:
    """Write ``report`` sorted by account id and database name to ``folder/file_name``.

    ``folder`` must not exist yet; it is created by this call.  ``names``
    maps report columns to other headers.  Returns the file path.
    """
    names = names or {}
    out = report.select(
        *[
            F.col(c).cast("decimal(18,2)").alias(c) if c == "avg_daily_uncompressed_gb" else F.col(c)
            for c in REPORT_COLUMNS
        ]
    ).orderBy("account_id", "database_name").withColumnsRenamed(names)
    parts = f"{folder}/parts"
    out.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(parts)
    parts_path, fs = _fs(spark, parts)
    written = [s.getPath() for s in fs.listStatus(parts_path) if s.getPath().getName().startswith("part-")]
    if len(written) != 1:
        raise RuntimeError(f"expected one CSV part file, found {len(written)}")
    target, _ = _fs(spark, f"{folder}/{file_name}")
    if not fs.rename(written[0], target):
        raise RuntimeError(f"could not name the report file {target}")
    return f"{folder}/{file_name}"


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Give the file ``target`` the content of ``source``, whether it exists or not."""
    source_path, source_fs = _fs(spark, source)
    target_path, target_fs = _fs(spark, target)
    if target_fs.exists(target_path) and target_fs.getFileStatus(target_path).isDirectory():
        raise IsADirectoryError(f"{target} is a folder, not a report file")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(source_fs, source_path, target_fs, target_path, False, True, conf)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file back with the report schema."""
    raw = spark.read.schema(REPORT).options(**CSV_READ_OPTIONS).option("mode", "FAILFAST").csv(path)
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() == "string"
            else F.col(f.name)
            for f in REPORT.fields
        ]
    )
