"""Exact sizes of tables that change file by file.

The size of every file is kept from run to run.  A run lists the table's files,
reads the rows of those that are new or were written again, forgets those that are
gone, and adds the sizes up.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargewise.functions.rowtext import row_text_length
from chargewise.schemas import FILE_SIZES
from chargewise.sources.versioned import VersionedTable

_VERSION = ["path", "modified", "length"]  # what tells one content of a file from the next
#: Files read by one Spark job; the sizes of each job are kept even if the run stops later.
FILES_PER_JOB = 5000


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Files of a table folder with their time of change and length; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", F.col("modificationTime").alias("modified"), "length")


def _file_sizes(spark: SparkSession, files: list[Row], schema: StructType) -> DataFrame:
    """Rows and text size of each of the ``files``, as they are when they are read."""
    table = spark.read.schema(schema).parquet(*[file["path"] for file in files])
    # Rows name their file as a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    read = table.select(
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_size").alias("length"),
        row_text_length(schema).cast("long").alias("chars"),
    )
    sizes = read.groupBy(*_VERSION).agg(F.count(F.lit(1)).alias("total_rows"), F.sum("chars").alias("table_bytes"))
    # Files without rows are listed too, so that they aren't read again.
    listed = spark.createDataFrame([tuple(file) for file in files], "path string, modified timestamp, length bigint")
    empty = listed.join(sizes.select("path"), "path", "left_anti").select(*_VERSION, F.lit(0).alias("total_rows"), F.lit(0).alias("table_bytes"))
    return sizes.unionByName(empty)


def _groups(files: DataFrame, size: int) -> Iterator[list[Row]]:
    group = []
    for file in files.toLocalIterator():
        group.append(file)
        if len(group) == size:
            yield group
            group = []
    if group:
        yield group


def update_table_size(spark: SparkSession, path: str, state_dir: str, files_per_job: int = FILES_PER_JOB) -> DataFrame:
    """Bring the size of the Parquet table at ``path`` up to date; one row.

    Returns ``total_rows``, ``table_bytes`` (characters of all row texts, less one a
    row), ``files`` and ``files_read``.  ``state_dir`` keeps the file sizes and belongs
    to this table.  A run that stops is simply started again: it reads what is still
    missing, and no file counts twice.  A folder without files has size 0.
    """
    state = VersionedTable(spark, state_dir, FILE_SIZES)
    files = list_files(spark, path)
    known = state.read().join(files, _VERSION, "left_semi")
    new = files.join(known, _VERSION, "left_anti")
    files_read, schema = 0, None
    for group in _groups(new, files_per_job):
        schema = schema or spark.read.parquet(path).schema
        sizes = _file_sizes(spark, group, schema)
        others = state.read().join(files, _VERSION, "left_semi").join(sizes.select("path"), "path", "left_anti")
        state.commit(others.unionByName(sizes))
        files_read += len(group)
    current = state.read().join(files, _VERSION, "left_semi")
    return current.agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum("table_bytes"), F.lit(0)).cast("double").alias("table_bytes"),
        F.count(F.lit(1)).alias("files"),
        F.lit(files_read).cast("long").alias("files_read"),
    )
