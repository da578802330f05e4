"""User tables named by the table catalog.

A catalog ``location`` is one of

* a table of the data folder (``<data_dir>/<location>.parquet``),
* ``table:<name>``, a table that Spark's catalog knows, by its qualified name,
* ``parquet:<path>``, ``orc:<path>`` or ``json:<path>``, files anywhere.

A plain location that escapes the folder, and any table that does not exist or
can't be opened, is *unreadable*; its databases are rejected from measurement
rather than sized partially.  An error that says nothing about the table, such as
a store that doesn't answer, is raised.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from chargewise.sources.read_faults import table_fault
from chargewise.sources.tables import table_path

FILE_FORMATS = ("parquet", "orc", "json")


def location_path(data_dir: str, location: str | None) -> str | None:
    """Path of a catalog location inside the data folder, or None if it points elsewhere."""
    if not location or location.startswith("/") or "\\" in location:
        return None
    parts = location.split("/")
    if any(part in ("", ".", "..") for part in parts) or ":" in location:
        return None
    return table_path(data_dir, location)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def open_user_table(
    spark: SparkSession, data_dir: str, location: str | None, schema: str | None = None
) -> tuple[DataFrame | None, str | None]:
    """Open a location as a DataFrame: ``(frame, None)``, or ``(None, reason)`` if unreadable.

    JSON files don't keep column order and types, so give their ``schema``.
    """
    kind, _, target = (location or "").partition(":")
    file_format, path = (kind, target) if target and kind in FILE_FORMATS else ("parquet", location_path(data_dir, location))
    try:
        if target and kind == "table":
            return (spark.table(target), None) if spark.catalog.tableExists(target) else (None, "not_found")
        if path is None:
            return None, "outside_data_folder"
        if not _path_exists(spark, path):
            return None, "not_found"
        reader = spark.read.format(file_format)
        if file_format == "json":
            reader = reader.option("mode", "FAILFAST")
        return (reader.schema(schema) if schema else reader).load(path), None
    except (PySparkException, Py4JJavaError) as error:
        fault = table_fault(error) or (isinstance(error, AnalysisException) and error.getCondition())
        if not fault:
            raise
        return None, f"unreadable: {fault}"
