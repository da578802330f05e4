"""Warehouse names that are probably misspelled names of a database's warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.naming import WAREHOUSE_CLASSES, warehouse_name_for
from chargewise.operators.metering import WAREHOUSE_KEY, distinct_intervals
from chargewise.operators.name_matching import close_names


def stray_warehouse_matches(metering: DataFrame, database_catalog: DataFrame, distance: int = 2) -> DataFrame:
    """Warehouses that belong to no database, each with the database warehouses whose names are close.

    One row per stray name and likely name of the same account, with the credits
    that the stray name used (exact repeated rows count once, nulls are skipped).
    """
    databases = database_catalog.select("account_key", "database_name").distinct()
    names = F.explode(F.array(*[warehouse_name_for("database_name", cls) for cls in WAREHOUSE_CLASSES]))
    expected = databases.select("account_key", "database_name", names.alias("expected_name"))
    metered = metering.select(*WAREHOUSE_KEY).distinct()
    strays = metered.join(expected.withColumnRenamed("expected_name", "warehouse_name"), WAREHOUSE_KEY, "left_anti")
    pairs = close_names(strays, expected, "account_key", "warehouse_name", "expected_name", distance)
    used = distinct_intervals(metering.join(pairs.select(*WAREHOUSE_KEY).distinct(), WAREHOUSE_KEY, "left_semi"))
    nothing = F.lit(0).cast("decimal(38,9)")
    credits = used.groupBy(*WAREHOUSE_KEY).agg(F.coalesce(F.sum("credits_used"), nothing).cast("decimal(38,9)").alias("credits"))
    return (
        pairs.join(expected, ["account_key", "expected_name"])
        .join(credits, WAREHOUSE_KEY)
        .select(*WAREHOUSE_KEY, "expected_name", "database_name", F.col("distance").cast("int").alias("distance"), "credits")
    )
