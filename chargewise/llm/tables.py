"""Reading corpus tables, keeping intermediate tables in shared storage, and linking rows into groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.session import new_state_dir
from chargewise.sources.tables import table_path

#: ASCII white space, which separates words.
SPACES = " \t\n\x0b\f\r"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``conversations``) of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared checkpoint folder and read it back.

    The files survive lost executors, and later steps don't compute it again.
    """
    spark = frame.sparkSession
    path = new_state_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def in_order(frame: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """The rows with ``place``, their number from 0 in this order; each task sorts and counts its own range."""
    rows = stored(frame.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), name)
    task = F.shiftright("_at", 33)  # the id holds the number of the task above that of the row
    starts, begin = [], 0
    for number, count in sorted(map(tuple, rows.groupBy(task).count().collect())):  # one row per task
        starts.append((number, begin))
        begin += count
    first = frame.sparkSession.createDataFrame(starts, "_task long, _first long")
    place = F.col("_first") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return rows.withColumn("_task", task).join(F.broadcast(first), "_task").withColumn("place", place).drop("_at", "_task", "_first")


def connected_groups(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (``a``, ``b``: integers), as ``node``, ``root``.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger ones, then to its smaller ones.  Every step joins
    edges with one minimum per node, so a node with very many links is split
    like any skewed join, and the rounds grow with the logarithm of a chain's length.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        ways = pairs.select(F.col("a").alias("node"), F.col("b").alias("other"))
        if larger:
            ways = ways.unionByName(pairs.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = ways.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        moved = ways.join(least, "node")
        if larger:
            moved = moved.where(F.col("other") > F.col("node"))
        linked = moved.select(F.col("other").alias("a"), F.col("root").alias("b"))
        if not larger:
            linked = linked.unionByName(least.select(F.col("node").alias("a"), F.col("root").alias("b")))
        return linked.where("a > b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = stored(pairs, "links")
    before = state(pairs)
    while True:
        pairs = stored(star(star(pairs, larger=True), larger=False), "links")
        now = state(pairs)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
