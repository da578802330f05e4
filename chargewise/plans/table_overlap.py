"""User tables that hold the same rows, found from small sketches of their row hashes.

Of every table the distinct row hashes are stored once.  The smallest of them make up
its sketch: a fair sample that all tables choose alike, so the shares of two tables'
rows can be read off their sketches.  Tables are compared only if the very smallest
hashes have one in common, which all tables that overlap enough do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.operators.sizing import LOCATIONS_PER_JOB, location_chunks, orderable
from chargewise.session import new_state_dir

#: Hashes in a sketch: an overlap of one half is off by 1% at most times.  Smaller tables are compared exactly.
SKETCH_ROWS = 16_384
#: Smallest hashes of which two tables must share one; with an overlap of 0.45 they share none once in 10^16 cases.
PROBE_ROWS = 64


def _row_hashes(name: str, table: DataFrame) -> DataFrame:
    """Distinct rows of a table as two hashes, with a hash of the names and types of its columns."""
    fields = sorted(table.schema.fields, key=lambda field: field.name)
    layout = "\n".join(f"{field.name} {field.dataType.simpleString()}" for field in fields)
    columns = [orderable(field) for field in fields]
    hashes = table.select(F.xxhash64(*columns).alias("row"), F.xxhash64(F.lit(1), *columns).alias("check")).distinct()
    return hashes.select(F.lit(name).alias("name"), F.xxhash64(F.lit(layout)).alias("layout"), "row", "check")


def overlapping_tables(spark: SparkSession, tables: dict[str, DataFrame], least: float = 0.5) -> DataFrame:
    """Pairs of tables of which at least the share ``least`` (0.45 or more) of their distinct rows is in both.

    Returns ``table_a`` (the name that comes first), ``table_b``, ``overlap`` and
    ``identical``, whether both hold exactly the same distinct rows.  Tables with
    other column names or types have nothing in common, nor have empty ones.
    """
    schema = "name string, layout long, row long, check long"
    folder = new_state_dir(spark, "table_overlap")
    spark.createDataFrame([], schema).write.parquet(folder)
    for chunk in location_chunks(tables, LOCATIONS_PER_JOB):
        reduce(DataFrame.unionByName, [_row_hashes(name, tables[name]) for name in chunk]).write.mode("append").parquet(folder)
    rows = spark.read.schema(schema).parquet(folder)

    wide = lambda column: F.sum(F.col(column).cast("decimal(38,0)"))
    totals = rows.groupBy("name", "layout").agg(F.count(F.lit(1)).alias("rows"), F.struct(F.count(F.lit(1)), wide("row"), wide("check")).alias("content"))
    # Hashes are even over all 64-bit numbers: twice the sketch lies below this bound, so no task sorts whole tables.
    bound = -(2.0**63) + 2.0**64 * 2 * SKETCH_ROWS / F.col("rows")
    low = rows.join(totals, ["name", "layout"]).where((F.col("rows") <= 4 * SKETCH_ROWS) | (F.col("row") < bound))
    place = F.row_number().over(Window.partitionBy("name").orderBy("row"))
    low.withColumn("place", place).where(F.col("place") <= SKETCH_ROWS).select("name", "layout", "content", "row", "place").write.parquet(f"{folder}_low")
    low = spark.read.parquet(f"{folder}_low")
    sketches = low.groupBy("name").agg(F.first("content").alias("content"), F.sort_array(F.collect_list("row")).alias("sketch"))

    probes = low.where(F.col("place") <= PROBE_ROWS)
    first = probes.select("layout", "row", F.col("name").alias("table_a"))
    second = probes.select("layout", "row", F.col("name").alias("table_b"))
    pairs = first.join(second, ["layout", "row"]).where("table_a < table_b").select("table_a", "table_b").distinct()
    a, b = sketches.select(F.col("name").alias("table_a"), F.struct("*").alias("a")), sketches.select(F.col("name").alias("table_b"), F.struct("*").alias("b"))
    # The smallest hashes of both tables together are a sketch of all their rows.
    both = F.slice(F.array_sort(F.array_union("a.sketch", "b.sketch")), 1, SKETCH_ROWS)
    shared = F.size(F.array_intersect(F.array_intersect("a.sketch", "b.sketch"), both))
    compared = pairs.join(a, "table_a").join(b, "table_b").select(
        "table_a", "table_b", (shared / F.size(both)).alias("overlap"), (F.col("a.content") == F.col("b.content")).alias("identical")
    )
    return compared.where(F.col("overlap") >= least)
