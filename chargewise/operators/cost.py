"""Credit attribution and pricing of customer databases.

A database's compute is the credits of its two warehouses, found by naming
convention.  Instead of looking each database's two warehouse names up in
the credit table (two joins), every billed warehouse name is parsed back to
the database it belongs to, the two classes are folded into one row per
database, and a single join on ``(account_key, database_name)`` attaches
them.  The mapping is one-to-one, so nothing is billed twice, and a
warehouse matching no database is simply not joined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.naming import (
    account_type_of,
    billed_class_of_warehouse,
    customer_of,
    database_of_warehouse,
    warehouse_name_for,
)
from chargewise.functions.numeric import round_money, round_quotient

DB_KEY = ["account_key", "database_name"]
def zero_money():
    """0.00 as ``decimal(18,2)``."""
    return F.lit(Decimal("0.00")).cast("decimal(18,2)")

# Prices: per compute credit, and per 1000 GB of average daily compressed storage.
CREDIT_PRICE = Decimal("3.52")
STORAGE_PRICE_PER_1000_GB = Decimal("23")


def credits_by_database(warehouse_credits: DataFrame, value: str = "credits", by: tuple = ()) -> DataFrame:
    """Fold SPM and INT warehouse figures onto the database each belongs to.

    ``by`` names extra key columns (e.g. a period id) kept in the grouping.
    """
    cls = billed_class_of_warehouse(F.col("warehouse_name"))
    return (
        warehouse_credits.withColumn("cls", cls)
        .where(F.col("cls").isNotNull())
        .groupBy(*by, "account_key", database_of_warehouse(F.col("warehouse_name")).alias("database_name"))
        .agg(
            F.sum(F.when(F.col("cls") == "SPM", F.col(value))).alias("spm_credits"),
            F.sum(F.when(F.col("cls") == "INT", F.col(value))).alias("int_credits"),
        )
    )


def attribute_credits(databases: DataFrame, warehouse_credits: DataFrame, by: tuple = ()) -> DataFrame:
    """Add ``spm_warehouse``, ``int_warehouse``, ``spm_credits``, ``int_credits`` (0.00 when absent)."""
    folded = credits_by_database(warehouse_credits, by=by)
    return (
        databases.join(folded, [*by, *DB_KEY], "left")
        .withColumn("spm_warehouse", warehouse_name_for(F.col("database_name"), "SPM"))
        .withColumn("int_warehouse", warehouse_name_for(F.col("database_name"), "INT"))
        .withColumn("spm_credits", F.coalesce(F.col("spm_credits").cast("decimal(18,2)"), zero_money()))
        .withColumn("int_credits", F.coalesce(F.col("int_credits").cast("decimal(18,2)"), zero_money()))
    )


def price(
    spm_credits,
    int_credits,
    avg_daily_storage_gb,
    credit_price: Decimal = CREDIT_PRICE,
    storage_price: Decimal = STORAGE_PRICE_PER_1000_GB,
):
    """Cost = credits x credit price + average daily GB / 1000 x storage price, exact, half up.

    The storage price is per 1000 GB and is not prorated by period length.
    """
    credits_cost = (spm_credits + int_credits) * F.lit(Decimal(credit_price))
    storage_cost = avg_daily_storage_gb * F.lit(Decimal(storage_price) / Decimal(1000))
    return round_money(credits_cost + storage_cost)


def database_cost(
    snapshot: DataFrame,
    averages: DataFrame,
    accounts: DataFrame,
    warehouse_credits: DataFrame,
    credit_price: Decimal = CREDIT_PRICE,
    storage_price: Decimal = STORAGE_PRICE_PER_1000_GB,
    by: tuple = (),
) -> DataFrame:
    """Priced rows for databases with a snapshot row and a period average.

    ``snapshot`` carries ``report_date``; ``accounts`` gives the account id
    and restricts rows to known accounts.  ``by`` names extra key columns
    (a period id) present in the snapshot, averages and credits.
    """
    base = (
        snapshot.select(*by, *DB_KEY, "report_date")
        .join(averages.select(*by, *DB_KEY, "avg_daily_storage_gb"), [*by, *DB_KEY], "inner")
        .join(accounts.select("account_key", "account_id"), "account_key", "inner")
    )
    priced = attribute_credits(base, warehouse_credits, by=by)
    return priced.select(
        *by,
        "report_date",
        "account_id",
        "account_key",
        customer_of(F.col("database_name")).alias("customer"),
        account_type_of(F.col("database_name")).alias("account_type"),
        "database_name",
        "avg_daily_storage_gb",
        "spm_credits",
        "int_credits",
        price(F.col("spm_credits"), F.col("int_credits"), F.col("avg_daily_storage_gb"), credit_price, storage_price).alias("cost"),
    )


def period_days(periods: DataFrame) -> DataFrame:
    """Explode ``(period_id, start, end, as_of)`` rows into one row per day of each period."""
    return periods.select(
        "period_id",
        F.explode(F.sequence(F.col("start"), F.col("end"))).alias("day"),
        (F.datediff("end", "start") + 1).alias("days"),
    )


def period_bytes(daily_bytes: DataFrame, periods: DataFrame) -> DataFrame:
    """Exact bytes of each database summed over the days of every period, with the period's day count."""
    days = period_days(periods)
    return (
        daily_bytes.join(days, F.col("usage_date") == F.col("day"))
        .groupBy("period_id", *DB_KEY)
        .agg(F.sum("bytes").alias("bytes"), F.max("days").alias("days"))
    )


def costs_for_periods(
    daily_bytes: DataFrame,
    daily_credits: DataFrame,
    periods: DataFrame,
    accounts: DataFrame,
    unit_bytes: int,
    credit_price: Decimal = CREDIT_PRICE,
    storage_price: Decimal = STORAGE_PRICE_PER_1000_GB,
) -> DataFrame:
    """Priced database rows for many periods at once.

    ``daily_bytes`` is the exact storage rollup per database and day and
    ``daily_credits`` the exact credit rollup per warehouse and day; each
    is scanned and deduplicated once.  A period total is the exact sum of its
    days, so every period's figures equal those of a single-period run.
    ``periods`` has ``period_id, start, end, as_of`` (one row per period).
    """
    days = period_days(periods).withColumnRenamed("day", "pday")
    by = ("period_id",)
    average = round_quotient(F.col("bytes"), F.col("days").cast("long") * F.lit(unit_bytes).cast("long"))
    averages = period_bytes(daily_bytes, periods).select("period_id", *DB_KEY, average.alias("avg_daily_storage_gb"))
    snapshot = daily_bytes.join(periods.select("period_id", "as_of"), F.col("usage_date") == F.col("as_of")).select(
        "period_id", *DB_KEY, F.col("as_of").alias("report_date")
    )
    credits = (
        daily_credits.join(days, F.col("day") == F.col("pday"))
        .groupBy("period_id", "account_key", "warehouse_name")
        .agg(F.coalesce(round_money(F.sum("credits")), zero_money()).alias("credits"))
    )
    return database_cost(snapshot, averages, accounts, credits, credit_price, storage_price, by=by)
