"""Billing control: budgets against use, month closes with later adjustments, and old reports explained."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargewise.functions.numeric import GB, half_up_sql, round_money, round_quotient
from chargewise.operators.cost import (
    CREDIT_PRICE,
    STORAGE_PRICE_PER_1000_GB,
    costs_for_periods,
    period_bytes,
    price,
    zero_money,
)
from chargewise.operators.metering import WAREHOUSE_KEY, daily_warehouse_credits, distinct_intervals
from chargewise.operators.storage import current_storage, daily_storage_bytes, usage_span
from chargewise.plans.common import inputs
from chargewise.plans.cost_jobs import PERIOD_COST_SQL, months_within
from chargewise.plans.runs import RESOLVE_REPORT_PERIODS_SQL, resolved_runs, run_rollups, write_run_csvs
from chargewise.plans.sql_parts import CURRENT_STORAGE_SQL, DISTINCT_METERING_SQL
from chargewise.session import new_run_dir, new_state_dir
from chargewise.sources.tables import Tables
from chargewise.sources.versioned import MonthlyVersionedTable

DB_KEY = ["account_key", "database_name"]
BILLS = "account_key string, database_name string, month date, billed_cost decimal(18,2)"
POSTINGS = "account_key string, database_name string, month date, amount decimal(18,2), posted_until timestamp_ntz"


def _first_month_from(day: Column) -> Column:
    """The first month that starts on or after ``day``."""
    return F.trunc(F.add_months(F.date_sub(day, 1), 1), "month")


def budgets_by_month(credit_budgets: DataFrame, first: date, last: date) -> DataFrame:
    """The agreed credits of each warehouse for every month from ``first`` to ``last``; withdrawn budgets give no row.

    A budget holds from its first full month until a later one takes over; of
    several for one month, the one set last counts.
    """
    latest = credit_budgets.groupBy(*WAREHOUSE_KEY, _first_month_from(F.col("valid_from")).alias("since")).agg(
        F.max(F.struct("valid_from", "set_at", "budget_id", "monthly_credits")).alias("latest")
    )
    following = F.lead("since").over(Window.partitionBy(*WAREHOUSE_KEY).orderBy("since"))
    until = F.coalesce(F.add_months(following, -1), F.lit(last))
    return (
        latest.select(
            *WAREHOUSE_KEY,
            F.greatest("since", F.lit(first)).alias("since"),
            F.least(until, F.lit(last)).alias("until"),
            F.col("latest.monthly_credits").alias("budget"),
        )
        .where((F.col("since") <= F.col("until")) & F.col("budget").isNotNull())
        .select(*WAREHOUSE_KEY, F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("month"), "budget")
    )


def credit_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly credits of each warehouse beside its budget, unbudgeted use and unused budgets included."""
    t = inputs(spark, data_dir)
    month = F.trunc(F.to_date("start_time"), "month")
    span = t.warehouse_metering.agg(F.min("start_time").alias("lo"), F.max("start_time").alias("hi")).select(
        F.trunc(F.to_date("lo"), "month").alias("first"), F.trunc(F.to_date("hi"), "month").alias("last")
    ).first()
    used = (
        distinct_intervals(t.warehouse_metering)
        .groupBy(*WAREHOUSE_KEY, month.alias("month"))
        .agg(round_money(F.sum("credits_used")).alias("credits"))
    )
    no_budget = used.withColumn("budget", F.lit(None).cast("decimal(18,2)"))
    if span["first"] is None:
        both = no_budget
    else:
        budgets = budgets_by_month(t.credit_budgets, span["first"], span["last"])
        both = no_budget.unionByName(budgets.withColumn("credits", F.lit(None).cast("decimal(18,2)")))
    return (
        both.groupBy(*WAREHOUSE_KEY, "month")
        .agg(F.coalesce(F.max("credits"), zero_money()).alias("credits"), F.max("budget").alias("budget"))
        .withColumn("variance", (F.col("credits") - F.col("budget")).cast("decimal(18,2)"))
        .withColumn("over_budget", F.col("credits") > F.col("budget"))
    )


def _close_of(day: Column, close_days: int) -> Column:
    """When the bill of a day's month closes: midnight, ``close_days`` after the month's last day."""
    return F.date_add(F.last_day(day), close_days).cast("timestamp_ntz")


def _month_costs(t: Tables, months: DataFrame, storage: DataFrame, metering: DataFrame, prices: tuple) -> DataFrame:
    costs = costs_for_periods(
        daily_storage_bytes(current_storage(storage)), daily_warehouse_credits(metering), months, t.accounts, GB, *prices
    )
    return costs.where(F.col("cost").isNotNull()).select(*DB_KEY, F.col("period_id").alias("month"), "cost")


def month_close_adjustments(
    spark: SparkSession,
    data_dir: str,
    close_days: int = 5,
    credit_price: Decimal = CREDIT_PRICE,
    storage_price: Decimal = STORAGE_PRICE_PER_1000_GB,
    state_dir: str | None = None,
) -> DataFrame:
    """Each month's bill as of its close, its cost from all rows, and the difference.

    A bill is stored once its month has closed (the feeds hold a load from the
    close or later) and never changes.  What later rows change is posted below
    ``state_dir/postings``: each run posts the difference to what was posted
    before, so a repeated run posts nothing.  Months still open show the bill as it stands.
    """
    t = inputs(spark, data_dir)
    state_dir = state_dir or new_state_dir(spark, "month_close_adjustments")
    prices = (credit_price, storage_price)
    lo, hi = usage_span(t.storage_history)
    months = months_within(lo, hi)
    loads = [feed.agg(F.max("loaded_at")).first()[0] for feed in (t.storage_history, t.warehouse_metering)]
    newest: datetime = max(at for at in loads if at is not None)

    bills = MonthlyVersionedTable(spark, f"{state_dir}/bills", StructType.fromDDL(BILLS), "month")
    postings = MonthlyVersionedTable(spark, f"{state_dir}/postings", StructType.fromDDL(POSTINGS), "month")
    stored = bills.batch_ids()
    schema = "period_id date, start date, end date, as_of date"
    unbilled = [(first, first, last, last) for first, last in months if f"{first:%Y-%m}" not in stored]
    new_bills = _month_costs(
        t,
        spark.createDataFrame(unbilled, schema),
        t.storage_history.where(F.col("loaded_at") < _close_of(F.col("usage_date"), close_days)),
        t.warehouse_metering.where(F.col("loaded_at") < _close_of(F.to_date("start_time"), close_days)),
        prices,
    ).withColumnRenamed("cost", "billed_cost")
    run_dir = new_run_dir(state_dir)
    new_bills.write.parquet(f"{run_dir}/bills")
    new_bills = spark.read.schema(BILLS).parquet(f"{run_dir}/bills")
    closed = _close_of(F.col("month"), close_days) <= F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz")
    bills.merge(new_bills.where(closed), lambda rows: rows, batch_id=1)

    final = _month_costs(
        t,
        spark.createDataFrame([(first, first, last, last) for first, last in months], schema),
        t.storage_history,
        t.warehouse_metering,
        prices,
    ).withColumnRenamed("cost", "final_cost")
    billed = bills.read().unionByName(new_bills.where(~closed))
    nothing = zero_money()
    difference = F.coalesce("final_cost", nothing) - F.coalesce("billed_cost", nothing)
    billed.join(final, [*DB_KEY, "month"], "full").select(
        *DB_KEY, "month", "billed_cost", "final_cost", difference.cast("decimal(18,2)").alias("adjustment")
    ).write.parquet(f"{run_dir}/adjustments")
    adjustments = spark.read.parquet(f"{run_dir}/adjustments")

    posted = postings.read().groupBy(*DB_KEY, "month").agg(F.sum("amount").alias("posted"))
    amount = F.col("adjustment") - F.coalesce("posted", nothing)
    due = (
        adjustments.where(closed)
        .join(posted, [*DB_KEY, "month"], "left")
        .select(
            *DB_KEY,
            "month",
            amount.cast("decimal(18,2)").alias("amount"),
            F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz").alias("posted_until"),
        )
        .where(F.col("amount") != 0)
    )
    postings.merge(due, lambda rows: rows)
    return adjustments


def reconcile_legacy_reports(
    spark: SparkSession,
    data_dir: str,
    credit_price: Decimal = CREDIT_PRICE,
    storage_price: Decimal = STORAGE_PRICE_PER_1000_GB,
    csv_names: dict[str, str] | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Every requested run's costs beside those of old reports, which divided storage by a day-of-month difference.

    Also writes the old figures as one CSV per run below ``state_dir``;
    ``csv_names`` maps column names to the headers its readers expect.
    """
    t = inputs(spark, data_dir)
    run_dir = new_run_dir(state_dir or new_state_dir(spark, "reconcile_legacy_reports"))
    resolved_runs(t.report_runs).where(F.col("status") == "valid").select(
        "run_id", "as_of", F.col("start_date").alias("start"), F.col("end_date").alias("end"), "days", "legacy_days"
    ).write.parquet(f"{run_dir}/runs")
    runs = spark.read.parquet(f"{run_dir}/runs")
    daily_bytes, daily_credits = run_rollups(t, runs, run_dir)
    periods = runs.select(F.col("run_id").alias("period_id"), "start", "end", "as_of")
    costs = costs_for_periods(daily_bytes, daily_credits, periods, t.accounts, GB, credit_price, storage_price)
    legacy_days = F.col("legacy_days").cast("long")
    legacy_gb = round_quotient(F.col("bytes") * F.signum(legacy_days).cast("int"), F.abs(legacy_days) * F.lit(GB))
    legacy_cost = price(F.col("spm_credits"), F.col("int_credits"), F.col("legacy_storage_gb"), credit_price, storage_price)
    (
        costs.join(period_bytes(daily_bytes, periods).drop("days"), ["period_id", *DB_KEY])
        .withColumnRenamed("period_id", "run_id")
        .join(runs.select("run_id", "days", "legacy_days"), "run_id")
        .withColumn("legacy_storage_gb", legacy_gb)
        .withColumn("legacy_cost", legacy_cost)
        .select(
            "run_id",
            *DB_KEY,
            "days",
            "legacy_days",
            F.col("avg_daily_storage_gb").alias("storage_gb"),
            "legacy_storage_gb",
            "cost",
            "legacy_cost",
            (F.col("legacy_cost") - F.col("cost")).cast("decimal(18,2)").alias("difference"),
        )
        .write.parquet(f"{run_dir}/comparison")
    )
    comparison = spark.read.parquet(f"{run_dir}/comparison")
    names = csv_names or {}
    legacy = comparison.select(
        "run_id", *[F.col(c).alias(names.get(c, c)) for c in (*DB_KEY, "legacy_days", "legacy_storage_gb", "legacy_cost")]
    )
    write_run_csvs(spark, legacy, [r["run_id"] for r in runs.select("run_id").collect()], f"{run_dir}/csv", [names.get(c, c) for c in DB_KEY])
    return comparison


# Reference SQL (DuckDB) restating each job's result with the default parameters.

CREDIT_BUDGET_VARIANCE_SQL = f"""WITH {DISTINCT_METERING_SQL},
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', lo), hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT min(start_time) AS lo, max(start_time) AS hi FROM warehouse_metering)
),
used AS (
  SELECT account_key, warehouse_name, CAST(date_trunc('month', start_time) AS DATE) AS month,
         coalesce(CAST(round(sum(credits_used), 2) AS DECIMAL(18,2)), 0.00) AS credits
  FROM dm GROUP BY ALL
),
in_force AS (
  SELECT account_key, warehouse_name, month, monthly_credits AS budget
  FROM credit_budgets JOIN months ON valid_from <= month
  QUALIFY row_number() OVER (PARTITION BY account_key, warehouse_name, month
                             ORDER BY valid_from DESC, set_at DESC, budget_id DESC) = 1
)
SELECT account_key, warehouse_name, month, CAST(coalesce(credits, 0) AS DECIMAL(18,2)) AS credits, budget,
       CAST(coalesce(credits, 0) - budget AS DECIMAL(18,2)) AS variance, coalesce(credits, 0) > budget AS over_budget
FROM used FULL JOIN (SELECT * FROM in_force WHERE budget IS NOT NULL) b USING (account_key, warehouse_name, month)"""

_MONTH_PERIODS_SQL = """span AS (SELECT min(usage_date) AS lo, max(usage_date) AS hi FROM all_storage),
firsts AS (
  SELECT CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS first
  FROM span
),
periods AS (
  SELECT first AS period_id, first AS start_d, last_day(first) AS end_d, last_day(first) AS as_of
  FROM firsts, span WHERE first >= lo AND last_day(first) <= hi
)"""


def _month_cost_sql(storage_filter: str, metering_filter: str) -> str:
    """Costs of all months from the rows that pass the filters."""
    return f"""(WITH all_storage AS (SELECT * FROM main.storage_history),
  storage_history AS (SELECT * FROM main.storage_history WHERE {storage_filter}),
  warehouse_metering AS (SELECT * FROM main.warehouse_metering WHERE {metering_filter}),
  {CURRENT_STORAGE_SQL}, {DISTINCT_METERING_SQL}, {_MONTH_PERIODS_SQL}, {PERIOD_COST_SQL}
  SELECT account_key, database_name, period_id AS month, cost FROM pcost WHERE cost IS NOT NULL)"""


MONTH_CLOSE_ADJUSTMENTS_SQL = f"""SELECT account_key, database_name, month, b.cost AS billed_cost, f.cost AS final_cost,
       CAST(coalesce(f.cost, 0) - coalesce(b.cost, 0) AS DECIMAL(18,2)) AS adjustment
FROM {_month_cost_sql("loaded_at < last_day(usage_date) + 5", "loaded_at < last_day(CAST(start_time AS DATE)) + 5")} b
FULL JOIN {_month_cost_sql("true", "true")} f USING (account_key, database_name, month)"""

RECONCILE_LEGACY_REPORTS_SQL = f"""WITH {CURRENT_STORAGE_SQL}, {DISTINCT_METERING_SQL},
runs AS ({RESOLVE_REPORT_PERIODS_SQL}),
periods AS (SELECT run_id AS period_id, start_date AS start_d, end_date AS end_d, as_of FROM runs WHERE status = 'valid'),
{PERIOD_COST_SQL},
sums AS (
  SELECT pr.period_id, d.account_key, d.database_name, sum(d.bytes) AS bytes
  FROM cur_days d JOIN periods pr ON d.usage_date BETWEEN pr.start_d AND pr.end_d GROUP BY ALL
),
l AS (
  SELECT r.run_id, c.account_key, c.database_name, r.days, r.legacy_days, c.avg_daily_storage_gb AS storage_gb,
         {half_up_sql('s.bytes * sign(r.legacy_days)', f'abs(CAST(r.legacy_days AS BIGINT)) * {GB}')} AS legacy_storage_gb,
         c.cost, c.spm_credits + c.int_credits AS credits
  FROM pcost c JOIN runs r ON r.run_id = c.period_id JOIN sums s USING (period_id, account_key, database_name)
),
p AS (SELECT *, CAST(round(credits * 3.52 + legacy_storage_gb * 0.023, 2) AS DECIMAL(18,2)) AS legacy_cost FROM l)
SELECT run_id, account_key, database_name, days, legacy_days, storage_gb, legacy_storage_gb, cost, legacy_cost,
       CAST(legacy_cost - cost AS DECIMAL(18,2)) AS difference
FROM p"""
