"""Forecasts and segmentation built on the daily and monthly rollups."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.naming import billed_class_of_warehouse, database_of_warehouse
from chargewise.operators.metering import daily_warehouse_credits
from chargewise.operators.storage import current_storage, daily_storage_bytes
from chargewise.plans.common import inputs
from chargewise.plans.cost_jobs import _monthly_class_credits
from chargewise.session import new_state_dir

DB_KEY = ["account_key", "database_name"]


def _full_months(lo: date, hi: date) -> tuple[date, date] | None:
    """First and last full calendar month (first days) inside ``[lo, hi]``."""
    first = lo if lo.day == 1 else (lo.replace(day=1) + timedelta(days=32)).replace(day=1)
    after = (hi + timedelta(days=1)).replace(day=1) if (hi + timedelta(days=1)).day == 1 else hi.replace(day=1)
    last = (after - timedelta(days=1)).replace(day=1)
    return (first, last) if first <= last else None


def monthly_credit_forecast(spark: SparkSession, data_dir: str, min_trend_months: int = 3) -> DataFrame:
    """Next month's SPM + INT credits per catalog database from its full months of metering.

    With at least ``min_trend_months`` months the forecast extends the
    least-squares line through the monthly totals (never below zero);
    otherwise it is the mean month.  Months without metering after the first
    metered one count as zero, so stopped customers fade out.  Moments are aggregated per database in
    one grouped pass.
    """
    t = inputs(spark, data_dir)
    span = t.warehouse_metering.agg(F.min("start_time").alias("lo"), F.max("start_time").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame(
            [],
            "account_key string, database_name string, forecast_month date, months bigint, mean_credits double, "
            "slope_per_month double, forecast_credits double, method string",
        )
    months = _full_months(span["lo"].date(), span["hi"].date())
    monthly = _monthly_class_credits(t.warehouse_metering).join(t.database_catalog.select(*DB_KEY).distinct(), DB_KEY, "left_semi")
    if months is None:
        monthly = monthly.where(F.lit(False))
        next_month = span["hi"].date().replace(day=1)
    else:
        monthly = monthly.where(F.col("month").between(F.lit(months[0]), F.lit(months[1])))
        next_month = (months[1] + timedelta(days=32)).replace(day=1)
    points = monthly.select(
        *DB_KEY,
        F.months_between(F.col("month"), F.lit(next_month)).cast("double").alias("x"),
        # Each class as double before adding: a sum of two decimal(38,9) would drop a decimal place.
        (F.coalesce(F.col("spm").cast("double"), F.lit(0.0)) + F.coalesce(F.col("int").cast("double"), F.lit(0.0))).alias("y"),
    )
    # Months from the first metered one to the last full one have x = -n, ..., -1; those without rows add no credits.
    n = F.col("months")
    fit = (
        points.groupBy(*DB_KEY)
        .agg((-F.min("x")).cast("long").alias("months"), F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
        .withColumn("mean_credits", F.col("sy") / n)
        .withColumn("mx", -(n + 1) / 2)
        .withColumn("cxy", F.col("sxy") / n - F.col("mx") * F.col("mean_credits"))
        .withColumn("vx", (n * n - 1) / 12)
    )
    trend = (F.col("months") >= min_trend_months) & (F.col("vx") > 0)
    slope = F.when(trend, F.col("cxy") / F.col("vx"))
    at_next = F.col("mean_credits") - slope * F.col("mx")
    return fit.select(
        *DB_KEY,
        F.lit(next_month).alias("forecast_month"),
        "months",
        "mean_credits",
        slope.alias("slope_per_month"),
        F.when(trend, F.greatest(at_next, F.lit(0.0))).otherwise(F.col("mean_credits")).alias("forecast_credits"),
        F.when(trend, F.lit("linear_trend")).otherwise(F.lit("mean")).alias("method"),
    )


def usage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: mean daily GB, storage growth, mean daily billed credits, share of active days."""
    t = inputs(spark, data_dir)
    daily_bytes = daily_storage_bytes(current_storage(t.storage_history))
    known_day = F.when(F.col("bytes").isNotNull(), F.col("usage_date"))  # growth runs between days with a known size
    storage = daily_bytes.groupBy(*DB_KEY).agg(
        F.avg(F.col("bytes").cast("double") / F.lit(float(1024**3))).alias("avg_storage_gb"),
        F.min_by(F.col("bytes").cast("double"), known_day).alias("first_bytes"),
        F.max_by(F.col("bytes").cast("double"), known_day).alias("last_bytes"),
        F.count(F.lit(1)).alias("storage_days"),
    )
    credits = (
        daily_warehouse_credits(t.warehouse_metering)
        .where(billed_class_of_warehouse(F.col("warehouse_name")).isNotNull())
        .groupBy("account_key", database_of_warehouse(F.col("warehouse_name")).alias("database_name"), "day")
        .agg(F.sum("credits").alias("credits"))
        .groupBy(*DB_KEY)
        .agg(F.sum(F.col("credits").cast("double")).alias("total_credits"), F.count(F.lit(1)).alias("credit_days"))
    )
    growth = F.when(F.col("first_bytes") > 0, F.col("last_bytes") / F.col("first_bytes") - 1).otherwise(F.lit(0.0))
    return storage.join(credits, DB_KEY, "left").select(
        *DB_KEY,
        F.coalesce(F.col("avg_storage_gb"), F.lit(0.0)).alias("avg_storage_gb"),
        growth.alias("storage_growth"),
        (F.coalesce(F.col("total_credits"), F.lit(0.0)) / F.col("storage_days")).alias("avg_daily_credits"),
        (F.coalesce(F.col("credit_days"), F.lit(0)) / F.col("storage_days")).alias("active_days_share"),
    )


def database_usage_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster databases by daily storage and credit profile (standardised features, k-means).

    Features are log-scaled sizes, credits and storage growth over the span,
    and the share of days with billed compute; k-means runs distributed in
    Spark ML, one pass over the profiles per iteration, until its centres rest.
    """
    folder = new_state_dir(spark, "usage_profiles")
    usage_profiles(spark, data_dir).write.parquet(folder)  # k-means reads them once per iteration
    profiles = spark.read.parquet(folder)
    features = profiles.select(
        "*",
        F.log1p(F.greatest(F.col("avg_storage_gb"), F.lit(0.0))).alias("f_storage"),
        F.log1p(F.greatest(F.col("avg_daily_credits"), F.lit(0.0))).alias("f_credits"),
        F.asinh("storage_growth").alias("f_growth"),  # log-like, also defined for shrinking databases
        F.col("active_days_share").alias("f_active"),
    )
    n = features.count()
    if n == 0:
        return profiles.withColumn("cluster", F.lit(None).cast("int"))
    assembled = VectorAssembler(inputCols=["f_storage", "f_credits", "f_growth", "f_active"], outputCol="raw").transform(features)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(
        k=max(1, min(k, n)), seed=seed, maxIter=200, tol=1e-9, featuresCol="features", predictionCol="cluster"
    ).fit(scaled)
    return model.transform(scaled).select(
        *DB_KEY,
        F.col("cluster").cast("int").alias("cluster"),
        "avg_storage_gb",
        "storage_growth",
        "avg_daily_credits",
        "active_days_share",
    )
