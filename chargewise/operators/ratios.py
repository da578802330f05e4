"""Compression ratios: uncompressed size over today's compressed size.

Measurement covers in-scope databases of accounts that have a snapshot on
the as-of day and have no cache row yet.  A database that cannot be listed
(unknown to the catalog) or has an unreadable table is rejected whole: no
partial size is ever saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.numeric import round_decimal_quotient

DB_KEY = ["account_key", "database_name"]


def ratio_from_sizes(sizes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Ratio and status for sized databases.

    ``sizes`` has ``size_gb`` (decimal, two places); ``snapshot`` has
    ``compressed_gb``.  A positive compressed size gives the rounded quotient
    (``measured``); zero keeps the size as the ratio (``zero_compressed``);
    a missing or null one likewise (``no_snapshot``).
    """
    joined = sizes.join(snapshot.select(*DB_KEY, "compressed_gb"), DB_KEY, "left")
    compressed = F.col("compressed_gb")
    return joined.select(
        *DB_KEY,
        "size_gb",
        "compressed_gb",
        F.when(compressed > 0, round_decimal_quotient(F.col("size_gb"), compressed)).otherwise(F.col("size_gb")).alias("ratio"),
        F.when(compressed > 0, F.lit("measured"))
        .when(compressed == 0, F.lit("zero_compressed"))
        .otherwise(F.lit("no_snapshot"))
        .alias("ratio_status"),
    )


def unreadable_databases(tables: DataFrame, estimates: DataFrame) -> DataFrame:
    """Databases with at least one unreadable listed table, with the count and first bad location."""
    bad = tables.select(*DB_KEY, "location").join(
        estimates.where(F.col("readable")).select("location"), "location", "left_anti"
    )
    return bad.groupBy(*DB_KEY).agg(
        F.count(F.lit(1)).alias("bad_tables"), F.min("location").alias("first_bad_location")
    )


def drift(cached: DataFrame, fresh: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Relative change of fresh over cached ratios, flagged beyond ``threshold``."""
    joined = cached.select(*DB_KEY, F.col("ratio").alias("cached_ratio")).join(
        fresh.select(*DB_KEY, F.col("ratio").alias("fresh_ratio")), DB_KEY, "inner"
    )
    change = F.when(
        F.col("cached_ratio") != 0,
        (F.col("fresh_ratio").cast("double") - F.col("cached_ratio").cast("double")) / F.col("cached_ratio").cast("double"),
    )
    return joined.select(
        *DB_KEY,
        "cached_ratio",
        F.col("fresh_ratio").cast("double").alias("fresh_ratio"),
        change.alias("drift"),
        (F.abs(change) > F.lit(threshold)).alias("drifted"),
    )


