"""The usage feeds stored by usage month, so that a query on a period opens only its months.

A feed is loaded by a file stream that runs until it has caught up.  Its
checkpoint remembers which input files were taken in, and the sink's log lists
each finished batch's files: a run that stopped neither loses nor repeats rows, and
months without new rows keep their files.  New rows must come in new files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from chargewise.schemas import INPUT_SCHEMAS
from chargewise.sources.landing import FILES_PER_BATCH, feed_stream
from chargewise.sources.tables import Tables, table_path
from chargewise.sources.versioned import FILES_PER_MONTH

MONTH = "usage_month"
# The column that tells a row's usage day.
USAGE_TIME = {"storage_history": "usage_date", "warehouse_metering": "start_time"}


def usage_day(feed: str) -> Column:
    return F.to_date(USAGE_TIME[feed])


def load_feed(spark: SparkSession, data_dir: str, feed: str, store: str, max_files: int = FILES_PER_BATCH) -> None:
    """Add all rows of the feed's new files to ``store``; ``max_files`` limits the files of one batch.

    A batch adds at most ``FILES_PER_MONTH`` files to a month, however many tasks read it.
    """
    rows = feed_stream(spark, table_path(data_dir, feed), INPUT_SCHEMAS[feed], max_files)
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(FILES_PER_MONTH))
    query = (
        rows.withColumn(MONTH, F.trunc(usage_day(feed), "month"))
        .repartition(MONTH, share)
        .writeStream.partitionBy(MONTH)
        .format("parquet")
        .option("path", f"{store}/{feed}")
        .option("checkpointLocation", f"{store}/checkpoints/{feed}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_feed(spark: SparkSession, store: str, feed: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Stored rows with their month, limited to the months that the inclusive period touches."""
    schema = StructType([*INPUT_SCHEMAS[feed].fields, StructField(MONTH, DateType())])
    rows = spark.read.schema(schema).parquet(f"{store}/{feed}")
    if start is not None:
        rows = rows.where(F.col(MONTH) >= F.lit(start.replace(day=1)))
    if end is not None:
        rows = rows.where(F.col(MONTH) <= F.lit(end))
    return rows


def with_stored_feeds(tables: Tables, store: str, start: date, end: date) -> Tables:
    """The inputs with both usage feeds read from ``store``, for queries on days from ``start`` to ``end``."""
    return tables.replacing(**{feed: stored_feed(tables.spark, store, feed, start, end).drop(MONTH) for feed in USAGE_TIME})
