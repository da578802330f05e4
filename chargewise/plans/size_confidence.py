"""How far a table size estimated from a random sample can be from the true size.

The sample must not depend on how a table is stored, and every row must be equally
likely, copies of each other included.  So the copies of a row are numbered, each
copy draws a number from the row's hash, and the smallest draws make up the sample.
Only the rows drawn are rendered as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.rowtext import row_text_length
from chargewise.operators.sizing import SAMPLE_ROWS, distinct_locations, location_chunks, location_sizes, orderable
from chargewise.plans.common import inputs
from chargewise.session import new_state_dir
from chargewise.sources.user_tables import open_user_table

#: Standard errors to both sides of the estimate that hold the true size in 95% of samples.
STANDARD_ERRORS = 1.96
_COPIES_AT_ONCE = 10_000


def drawn_rows(table: DataFrame, total_rows: int, sample_rows: int = SAMPLE_ROWS, seed: int = 17) -> DataFrame:
    """Hashes of ``sample_rows`` rows drawn at random (column ``row``), one for each copy drawn."""
    rows = table.select(F.xxhash64(F.lit(seed), *[orderable(field) for field in table.schema.fields]).alias("row"))
    copies = rows.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    blocks = copies.select("row", "copies", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_AT_ONCE))).alias("from"))
    last = F.least(F.col("copies"), F.col("from") + _COPIES_AT_ONCE) - 1
    draws = blocks.select("row", F.explode(F.sequence("from", last)).alias("copy")).select("row", F.xxhash64("row", "copy").alias("draw"))
    if total_rows > 4 * sample_rows:
        # Draws are even over all 64-bit numbers: this part holds about twice the sample.
        draws = draws.where(F.col("draw") < -(2**63) + 2**64 * 2 * sample_rows // total_rows)
    return draws.orderBy("draw", "row").limit(sample_rows).select("row")


def size_interval(table: DataFrame, total_rows: int, sample_rows: int = SAMPLE_ROWS, seed: int = 17) -> DataFrame:
    """Size estimate of a table of ``total_rows`` rows with its 95% confidence interval; one row.

    A table of at most ``sample_rows`` rows is measured whole.  An empty one has no size.
    """
    drawn = drawn_rows(table, total_rows, sample_rows, seed).groupBy("row").agg(F.count(F.lit(1)).alias("times"))
    named = table.select(F.struct("*").alias("cells"), F.xxhash64(F.lit(seed), *[orderable(f) for f in table.schema.fields]).alias("row"))
    # At most as many distinct hashes as the sample has rows.
    found = named.join(F.broadcast(drawn), "row").groupBy("row", "times").agg(F.any_value("cells").alias("cells"))
    chars = found.select("times", "cells.*").select("times", row_text_length(table.schema).cast("double").alias("chars"))
    sums = chars.agg(
        F.sum("times").alias("n"), F.sum(F.col("times") * F.col("chars")).alias("sum"), F.sum(F.col("times") * F.col("chars") ** 2).alias("squares")
    )
    n, total = F.col("n"), F.lit(float(total_rows))
    variance = F.when(n > 1, F.greatest(F.col("squares") - F.col("sum") ** 2 / n, F.lit(0.0)) / (n - 1)).otherwise(0.0)
    error = total * F.sqrt(variance / n * (1 - n / total)) * STANDARD_ERRORS
    estimate = F.col("sum") * (total / n)
    return sums.select(
        F.lit(total_rows).cast("long").alias("total_rows"),
        *[F.when(n > 0, value).alias(name) for name, value in (("table_bytes", estimate), ("low_bytes", estimate - error), ("high_bytes", estimate + error))],
    )


def size_confidence(spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS, seed: int = 17) -> DataFrame:
    """Size estimate and 95% confidence interval of every readable location of the catalog."""
    sizes = location_sizes(spark, data_dir, distinct_locations(inputs(spark, data_dir).table_catalog), n=0)
    counts = {row["location"]: row["total_rows"] for row in sizes.where("readable").collect()}
    schema = "location string, total_rows long, table_bytes double, low_bytes double, high_bytes double"
    folder = new_state_dir(spark, "size_confidence")
    spark.createDataFrame([], schema).write.parquet(folder)
    for chunk in location_chunks(counts):
        tables = [(location, open_user_table(spark, data_dir, location)[0]) for location in chunk]
        intervals = [size_interval(table, counts[name], sample_rows, seed).select(F.lit(name).alias("location"), "*") for name, table in tables]
        reduce(DataFrame.unionByName, intervals).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
