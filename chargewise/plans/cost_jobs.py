"""Chargeback jobs: attribution, priced costs and the views built on them."""

from __future__ import annotations

import calendar
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.functions.naming import billed_class_of_warehouse, database_of_warehouse, warehouse_class
from chargewise.functions.numeric import round_money, round_quotient
from chargewise.operators.cost import CREDIT_PRICE, STORAGE_PRICE_PER_1000_GB
from chargewise.operators.cost import attribute_credits as attach_credits
from chargewise.operators.cost import costs_for_periods
from chargewise.operators.metering import daily_warehouse_credits, distinct_intervals, in_period, warehouse_credits
from chargewise.operators.storage import current_storage, daily_storage_bytes, period_storage, usage_span
from chargewise.functions.numeric import GB, half_up_sql
from chargewise.plans.common import inputs, monthly_cost, params_for, priced_databases
from chargewise.plans.sql_parts import (
    COST_PREFIX_SQL,
    CURRENT_STORAGE_SQL,
    DEFAULT_PARAMS_SQL,
    DISTINCT_METERING_SQL,
    account_type_sql,
    customer_sql,
    warehouse_name_sql,
)
from chargewise.session import new_state_dir

DB_KEY = ["account_key", "database_name"]


def attribute_credits(spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Each database's SPM and INT warehouse credits for a period, found by naming convention."""
    t = inputs(spark, data_dir)
    p = params_for(t, None, start, end)
    databases = period_storage(current_storage(t.storage_history), p.start, p.end, p.unit_bytes).select(*DB_KEY)
    return attach_credits(databases, warehouse_credits(t.warehouse_metering, p.start, p.end)).select(
        *DB_KEY, "spm_warehouse", "int_warehouse", "spm_credits", "int_credits"
    )


def database_monthly_cost(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    start: date | None = None,
    end: date | None = None,
    credit_price: Decimal = CREDIT_PRICE,
    storage_price: Decimal = STORAGE_PRICE_PER_1000_GB,
) -> DataFrame:
    """Cost per customer database for a period from storage and attributed credits (no sizing)."""
    t = inputs(spark, data_dir)
    return monthly_cost(t, params_for(t, as_of, start, end, credit_price=credit_price, storage_price=storage_price))


def unattributed_credits(
    spark: SparkSession, data_dir: str, as_of: date | None = None, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Period credits of warehouses that no reported database absorbs, with the reason and share."""
    t = inputs(spark, data_dir)
    p = params_for(t, as_of, start, end)
    return credits_without_database(warehouse_credits(t.warehouse_metering, p.start, p.end), monthly_cost(t, p).select(*DB_KEY))


def credits_without_database(wc: DataFrame, reported: DataFrame) -> DataFrame:
    """Warehouse credits ``wc`` that belong to none of the ``reported`` databases, with the reason and share."""
    # A billed warehouse is attributed when the database its name points to is reported.
    owner = wc.select(
        "account_key",
        "warehouse_name",
        "credits",
        billed_class_of_warehouse(F.col("warehouse_name")).alias("cls"),
        database_of_warehouse(F.col("warehouse_name")).alias("database_name"),
    )
    attributed = owner.where(F.col("cls").isNotNull()).join(reported, DB_KEY, "left_semi").select("account_key", "warehouse_name")
    totals = wc.groupBy("account_key").agg(F.sum("credits").alias("account_total"))
    left = wc.join(attributed, ["account_key", "warehouse_name"], "left_anti").join(totals, "account_key")
    share = F.when(F.col("account_total") != 0, F.col("credits").cast("double") / F.col("account_total").cast("double"))
    reason = F.when(warehouse_class(F.col("warehouse_name")) == "OTHER", F.lit("no_convention")).otherwise(F.lit("no_database"))
    return left.select("account_key", "warehouse_name", "credits", reason.alias("reason"), share.alias("share"))


def shared_warehouse_allocation(
    spark: SparkSession, data_dir: str, as_of: date | None = None, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Spread each account's unattributed credits over its reported databases by their own credits.

    The period's credits and costs, one row per warehouse and database, are
    stored first, so each feed is read and deduplicated once.
    """
    t = inputs(spark, data_dir)
    p = params_for(t, as_of, start, end)
    folder = new_state_dir(spark, "shared_warehouse_allocation")
    warehouse_credits(t.warehouse_metering, p.start, p.end).write.parquet(f"{folder}/credits")
    wc = spark.read.parquet(f"{folder}/credits")
    priced_databases(t, p, wc).write.parquet(f"{folder}/costs")
    costs = spark.read.parquet(f"{folder}/costs")
    pool = credits_without_database(wc, costs.select(*DB_KEY)).groupBy("account_key").agg(F.sum("credits").alias("pool"))
    rows = costs.select(*DB_KEY, (F.col("spm_credits") + F.col("int_credits")).cast("decimal(18,2)").alias("own_credits"))
    per_account = rows.groupBy("account_key").agg(F.sum("own_credits").alias("own_total"), F.count(F.lit(1)).alias("n"))
    joined = rows.join(per_account, "account_key").join(pool, "account_key", "left")
    pool_d = F.coalesce(F.col("pool"), F.lit(0)).cast("double")
    allocated = F.when(
        F.col("own_total") != 0, pool_d * F.col("own_credits").cast("double") / F.col("own_total").cast("double")
    ).otherwise(pool_d / F.col("n"))
    return joined.select(*DB_KEY, "own_credits", allocated.alias("allocated_credits"))


def customer_cost_across_accounts(
    spark: SparkSession, data_dir: str, as_of: date | None = None, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Total cost and usage per customer across accounts and environments."""
    t = inputs(spark, data_dir)
    rows = monthly_cost(t, params_for(t, as_of, start, end))
    return rows.groupBy("customer").agg(
        F.count(F.lit(1)).alias("databases"),
        F.countDistinct("account_key").alias("accounts"),
        F.sum("avg_daily_storage_gb").cast("decimal(18,2)").alias("avg_daily_storage_gb"),
        F.sum(F.col("spm_credits") + F.col("int_credits")).cast("decimal(18,2)").alias("credits"),
        F.sum("cost").cast("decimal(18,2)").alias("cost"),
    )


def cost_rollup(
    spark: SparkSession, data_dir: str, as_of: date | None = None, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Cost with subtotals by account, account type and customer, and a grand total."""
    t = inputs(spark, data_dir)
    rows = monthly_cost(t, params_for(t, as_of, start, end))
    rolled = rows.rollup("account_id", "account_type", "customer").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("databases"),
        F.sum(F.col("spm_credits") + F.col("int_credits")).cast("decimal(18,2)").alias("credits"),
        F.sum("cost").cast("decimal(18,2)").alias("cost"),
    )
    level = (F.lit(3) - F.bit_count(F.col("gid"))).cast("int")
    return rolled.select(level.alias("level"), "account_id", "account_type", "customer", "databases", "credits", "cost")


def top_costly_databases(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    start: date | None = None,
    end: date | None = None,
    k: int = 10,
) -> DataFrame:
    """The ``k`` most expensive databases of each account; ties at the boundary are all kept."""
    t = inputs(spark, data_dir)
    rows = monthly_cost(t, params_for(t, as_of, start, end)).where(F.col("cost").isNotNull())
    ranked = rows.withColumn("rank", F.rank().over(Window.partitionBy("account_id").orderBy(F.col("cost").desc())))
    return ranked.where(F.col("rank") <= k).select("account_id", "database_name", "cost", F.col("rank").cast("int"))


def _monthly_class_credits(metering: DataFrame) -> DataFrame:
    """Exact SPM and INT credits per database name and calendar month, over distinct intervals."""
    rows = distinct_intervals(metering).withColumn("cls", billed_class_of_warehouse(F.col("warehouse_name")))
    billed = rows.where(F.col("cls").isNotNull())
    return billed.groupBy(
        "account_key",
        database_of_warehouse(F.col("warehouse_name")).alias("database_name"),
        F.trunc(F.to_date("start_time"), "month").alias("month"),
    ).agg(
        F.max(F.when(F.col("cls") == "SPM", 1)).alias("has_spm"),
        F.max(F.when(F.col("cls") == "INT", 1)).alias("has_int"),
        F.sum(F.when(F.col("cls") == "SPM", F.col("credits_used"))).alias("spm"),
        F.sum(F.when(F.col("cls") == "INT", F.col("credits_used"))).alias("int"),
    )


def monthly_customer_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits of each catalog database's SPM and INT warehouses per calendar month."""
    t = inputs(spark, data_dir)
    monthly = _monthly_class_credits(t.warehouse_metering).join(
        t.database_catalog.select(*DB_KEY).distinct(), DB_KEY, "left_semi"
    )
    zero = F.lit(0).cast("decimal(18,2)")

    def credits(has: str, value: str):
        return F.when(F.col(has) == 1, F.coalesce(round_money(F.col(value)), zero))

    return monthly.select(*DB_KEY, "month", credits("has_spm", "spm").alias("spm_credits"), credits("has_int", "int").alias("int_credits"))


def credit_run_rate(spark: SparkSession, data_dir: str, as_of: date | None = None, over_run: float = 0.2) -> DataFrame:
    """Month-to-date SPM + INT credits of each catalog database, projected to the month's end.

    The projection is the month-to-date total scaled by days in the month over
    days elapsed (through ``as_of``, by default the last usage day loaded),
    rounded half up; ``over_run`` flags databases projected above the previous
    full month by more than that share, so a team can act before month end.
    Both months come from one scan of the metering feed, filtered at the
    scan to the two months, deduplicated, and summed per database name.
    """
    t = inputs(spark, data_dir)
    p = params_for(t, as_of)
    month = p.as_of.replace(day=1)
    previous = (month - timedelta(days=1)).replace(day=1)
    elapsed = p.as_of.day
    days = calendar.monthrange(month.year, month.month)[1]
    rows = distinct_intervals(t.warehouse_metering.where(in_period(previous, p.as_of)))
    billed = rows.where(billed_class_of_warehouse(F.col("warehouse_name")).isNotNull())
    this_month = F.col("start_time") >= F.lit(month).cast("timestamp_ntz")
    per_db = (
        billed.groupBy("account_key", database_of_warehouse(F.col("warehouse_name")).alias("database_name"))
        .agg(
            F.sum(F.when(this_month, F.col("credits_used"))).alias("mtd"),
            F.sum(F.when(~this_month, F.col("credits_used"))).alias("prev"),
        )
        .join(t.database_catalog.select(*DB_KEY).distinct(), DB_KEY, "left_semi")
    )
    zero = F.lit(0).cast("decimal(18,2)")
    nanos = (F.coalesce(F.col("mtd"), F.lit(0)).cast("decimal(30,9)") * F.lit(10**9).cast("decimal(10,0)")).cast("decimal(30,0)")
    projected = round_quotient(nanos * F.lit(days), elapsed * 10**9)
    out = per_db.select(
        *DB_KEY,
        F.lit(month).alias("month"),
        F.lit(elapsed).alias("days_elapsed"),
        F.lit(days).alias("days_in_month"),
        F.coalesce(round_money(F.col("mtd")), zero).alias("mtd_credits"),
        projected.alias("projected_credits"),
        F.coalesce(round_money(F.col("prev")), zero).alias("previous_month_credits"),
    )
    prev = F.col("previous_month_credits")
    return out.withColumn(
        "change",
        F.when(prev != 0, (F.col("projected_credits") - prev).cast("double") / prev.cast("double")),
    ).withColumn(
        "over_run",
        (prev > 0) & (F.col("projected_credits") > prev * F.lit(Decimal(str(1 + over_run)))),
    )


def _rollups(t) -> tuple[DataFrame, DataFrame]:
    return daily_storage_bytes(current_storage(t.storage_history)), daily_warehouse_credits(t.warehouse_metering)


def months_within(lo: date, hi: date) -> list[tuple[date, date]]:
    """First and last day of every calendar month that lies within ``[lo, hi]``."""
    months = []
    first = lo.replace(day=1) if lo.day == 1 else (lo.replace(day=1) + timedelta(days=32)).replace(day=1)
    while True:
        last = (first + timedelta(days=32)).replace(day=1) - timedelta(days=1)
        if last > hi:
            return months
        months.append((first, last))
        first = last + timedelta(days=1)


def cost_month_over_month(spark: SparkSession, data_dir: str, flag_ratio: float = 1.5) -> DataFrame:
    """Cost of each database for consecutive full calendar months, flagging large increases.

    All months are priced in one plan from daily rollups: storage and metering
    are each scanned and deduplicated once, not once per month.
    """
    t = inputs(spark, data_dir)
    lo, hi = usage_span(t.storage_history)
    months = months_within(lo, hi)
    periods = spark.createDataFrame(
        [(m0, m0, m1, m1) for m0, m1 in months], "period_id date, start date, end date, as_of date"
    )
    daily_bytes, daily_credits = _rollups(t)
    costs = costs_for_periods(daily_bytes, daily_credits, periods, t.accounts, 1024**3).where(F.col("cost").isNotNull())
    by_month = Window.partitionBy(*DB_KEY).orderBy("period_id")
    prev_month = F.lag("period_id").over(by_month)
    prev = F.when(F.add_months(prev_month, 1) == F.col("period_id"), F.lag("cost").over(by_month))
    out = costs.select(*DB_KEY, F.col("period_id").alias("month"), "cost", prev.alias("prev_cost"))
    ratio = F.when(F.col("prev_cost") != 0, F.col("cost").cast("double") / F.col("prev_cost").cast("double"))
    return out.select(
        *DB_KEY,
        "month",
        "cost",
        "prev_cost",
        (F.col("cost") - F.col("prev_cost")).cast("decimal(18,2)").alias("change"),
        ratio.alias("ratio"),
        (ratio > F.lit(flag_ratio)).alias("flagged"),
    )


def weekly_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per database for every complete Monday-to-Sunday week of the usage span, in one plan."""
    t = inputs(spark, data_dir)
    lo, hi = usage_span(t.storage_history)
    monday = lo + timedelta(days=(7 - lo.weekday()) % 7)
    weeks = []
    while monday + timedelta(days=6) <= hi:
        weeks.append((monday, monday, monday + timedelta(days=6), monday + timedelta(days=7)))
        monday += timedelta(days=7)
    periods = spark.createDataFrame(weeks, "period_id date, start date, end date, as_of date")
    daily_bytes, daily_credits = _rollups(t)
    costs = costs_for_periods(daily_bytes, daily_credits, periods, t.accounts, 1024**3)
    return costs.select(
        F.col("period_id").alias("week_start"),
        "account_id",
        "account_key",
        "customer",
        "account_type",
        "database_name",
        "avg_daily_storage_gb",
        "spm_credits",
        "int_credits",
        "cost",
    )


# Reference SQL (DuckDB) restating each job's result with the default parameters.

ATTRIBUTE_CREDITS_SQL = f"""WITH {COST_PREFIX_SQL}
SELECT v.account_key, v.database_name,
       {warehouse_name_sql('v.database_name', 'SPM')} AS spm_warehouse,
       {warehouse_name_sql('v.database_name', 'INT')} AS int_warehouse,
       coalesce(ws.credits, 0.00) AS spm_credits, coalesce(wi.credits, 0.00) AS int_credits
FROM avg_storage v
LEFT JOIN wc ws ON ws.account_key = v.account_key AND ws.warehouse_name = {warehouse_name_sql('v.database_name', 'SPM')}
LEFT JOIN wc wi ON wi.account_key = v.account_key AND wi.warehouse_name = {warehouse_name_sql('v.database_name', 'INT')}"""

DATABASE_MONTHLY_COST_SQL = f"""WITH {COST_PREFIX_SQL}
SELECT * FROM cost"""

_ATTRIBUTED_SQL = f"""attributed AS (
  SELECT account_key, {warehouse_name_sql('database_name', 'SPM')} AS warehouse_name FROM cost
  UNION SELECT account_key, {warehouse_name_sql('database_name', 'INT')} FROM cost
)"""

UNATTRIBUTED_CREDITS_SQL = f"""WITH {COST_PREFIX_SQL}, {_ATTRIBUTED_SQL},
totals AS (SELECT account_key, sum(credits) AS total FROM wc GROUP BY account_key)
SELECT w.account_key, w.warehouse_name, w.credits,
       CASE WHEN list_contains(string_split(w.warehouse_name, '_')[1:len(string_split(w.warehouse_name, '_')) - 1], 'SPM')
              OR list_contains(string_split(w.warehouse_name, '_')[1:len(string_split(w.warehouse_name, '_')) - 1], 'INT')
            THEN 'no_database' ELSE 'no_convention' END AS reason,
       CASE WHEN t.total <> 0 THEN CAST(w.credits AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM wc w JOIN totals t USING (account_key)
WHERE NOT EXISTS (SELECT 1 FROM attributed a WHERE a.account_key = w.account_key AND a.warehouse_name = w.warehouse_name)"""

SHARED_WAREHOUSE_ALLOCATION_SQL = f"""WITH {COST_PREFIX_SQL}, {_ATTRIBUTED_SQL},
pool AS (
  SELECT w.account_key, sum(w.credits) AS pool FROM wc w
  WHERE NOT EXISTS (SELECT 1 FROM attributed a WHERE a.account_key = w.account_key AND a.warehouse_name = w.warehouse_name)
  GROUP BY w.account_key
),
own AS (SELECT account_key, database_name, spm_credits + int_credits AS own_credits FROM cost),
per AS (SELECT account_key, sum(own_credits) AS own_total, count(*) AS n FROM own GROUP BY account_key)
SELECT o.account_key, o.database_name, o.own_credits,
       CASE WHEN per.own_total <> 0
            THEN CAST(coalesce(pool.pool, 0) AS DOUBLE) * CAST(o.own_credits AS DOUBLE) / CAST(per.own_total AS DOUBLE)
            ELSE CAST(coalesce(pool.pool, 0) AS DOUBLE) / per.n END AS allocated_credits
FROM own o JOIN per USING (account_key) LEFT JOIN pool USING (account_key)"""

CUSTOMER_COST_ACROSS_ACCOUNTS_SQL = f"""WITH {COST_PREFIX_SQL}
SELECT customer, count(*) AS databases, count(DISTINCT account_key) AS accounts,
       sum(avg_daily_storage_gb) AS avg_daily_storage_gb, sum(spm_credits + int_credits) AS credits, sum(cost) AS cost
FROM cost GROUP BY customer"""

COST_ROLLUP_SQL = f"""WITH {COST_PREFIX_SQL}
SELECT CAST(3 - (grouping(account_id) + grouping(account_type) + grouping(customer)) AS INTEGER) AS level,
       account_id, account_type, customer, count(*) AS databases,
       sum(spm_credits + int_credits) AS credits, sum(cost) AS cost
FROM cost GROUP BY ROLLUP (account_id, account_type, customer)"""

TOP_COSTLY_DATABASES_SQL = f"""WITH {COST_PREFIX_SQL},
r AS (SELECT account_id, database_name, cost, CAST(rank() OVER (PARTITION BY account_id ORDER BY cost DESC) AS INTEGER) AS rank
      FROM cost WHERE cost IS NOT NULL)
SELECT * FROM r WHERE rank <= 10"""

MONTHLY_CUSTOMER_CREDITS_SQL = f"""WITH {DISTINCT_METERING_SQL},
names AS (SELECT DISTINCT account_key, database_name FROM database_catalog),
m AS (SELECT account_key, warehouse_name, CAST(date_trunc('month', start_time) AS DATE) AS month,
             CAST(round(coalesce(sum(credits_used), 0), 2) AS DECIMAL(18,2)) AS credits
      FROM dm GROUP BY ALL),
j AS (
  SELECT n.account_key, n.database_name, m.month,
         max(CASE WHEN m.warehouse_name = {warehouse_name_sql('n.database_name', 'SPM')} THEN m.credits END) AS spm_credits,
         max(CASE WHEN m.warehouse_name = {warehouse_name_sql('n.database_name', 'INT')} THEN m.credits END) AS int_credits
  FROM names n JOIN m ON m.account_key = n.account_key
   AND m.warehouse_name IN ({warehouse_name_sql('n.database_name', 'SPM')}, {warehouse_name_sql('n.database_name', 'INT')})
  GROUP BY ALL
)
SELECT * FROM j"""

PERIOD_COST_SQL = f"""cur_days AS (
  SELECT account_key, database_name, usage_date, sum(average_database_bytes + average_failsafe_bytes) AS bytes
  FROM cur GROUP BY ALL
),
pavg AS (
  SELECT pr.period_id, d.account_key, d.database_name,
         {half_up_sql('sum(d.bytes)', f'{GB} * any_value(pr.end_d - pr.start_d + 1)')} AS avg_daily_storage_gb
  FROM cur_days d JOIN periods pr ON d.usage_date BETWEEN pr.start_d AND pr.end_d GROUP BY ALL
),
psnap AS (
  SELECT pr.period_id, d.account_key, d.database_name, pr.as_of AS report_date
  FROM cur_days d JOIN periods pr ON d.usage_date = pr.as_of
),
pwc AS (
  SELECT pr.period_id, m.account_key, m.warehouse_name, coalesce(CAST(round(sum(m.credits_used), 2) AS DECIMAL(18,2)), 0.00) AS credits
  FROM dm m JOIN periods pr ON m.start_time >= CAST(pr.start_d AS TIMESTAMP) AND m.start_time < CAST(pr.end_d + 1 AS TIMESTAMP)
  GROUP BY ALL
),
pcost AS (
  SELECT s.period_id, s.report_date, a.account_id, s.account_key,
         {customer_sql('s.database_name')} AS customer, {account_type_sql('s.database_name')} AS account_type,
         s.database_name, v.avg_daily_storage_gb,
         coalesce(ws.credits, 0.00) AS spm_credits, coalesce(wi.credits, 0.00) AS int_credits,
         CAST(round((coalesce(ws.credits, 0.00) + coalesce(wi.credits, 0.00)) * 3.52 + v.avg_daily_storage_gb * 0.023, 2) AS DECIMAL(18,2)) AS cost
  FROM psnap s JOIN pavg v USING (period_id, account_key, database_name)
  JOIN accounts a ON a.account_key = s.account_key
  LEFT JOIN pwc ws ON ws.period_id = s.period_id AND ws.account_key = s.account_key AND ws.warehouse_name = {warehouse_name_sql('s.database_name', 'SPM')}
  LEFT JOIN pwc wi ON wi.period_id = s.period_id AND wi.account_key = s.account_key AND wi.warehouse_name = {warehouse_name_sql('s.database_name', 'INT')}
)"""

WEEKLY_COST_HISTORY_SQL = f"""WITH {CURRENT_STORAGE_SQL}, {DISTINCT_METERING_SQL},
span AS (SELECT min(usage_date) AS lo, max(usage_date) AS hi FROM storage_history),
mondays AS (
  SELECT CAST(unnest(generate_series(CAST(date_trunc('week', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS monday
  FROM span
),
periods AS (
  SELECT monday AS period_id, monday AS start_d, monday + 6 AS end_d, monday + 7 AS as_of
  FROM mondays, span WHERE monday >= lo AND monday + 6 <= hi
),
{PERIOD_COST_SQL}
SELECT period_id AS week_start, account_id, account_key, customer, account_type, database_name,
       avg_daily_storage_gb, spm_credits, int_credits, cost
FROM pcost"""

COST_MONTH_OVER_MONTH_SQL = f"""WITH {CURRENT_STORAGE_SQL}, {DISTINCT_METERING_SQL},
span AS (SELECT min(usage_date) AS lo, max(usage_date) AS hi FROM storage_history),
firsts AS (
  SELECT CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS first
  FROM span
),
periods AS (
  SELECT first AS period_id, first AS start_d, CAST(first + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS end_d,
         CAST(first + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS as_of
  FROM firsts, span WHERE first >= lo AND CAST(first + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) <= hi
),
{PERIOD_COST_SQL},
c AS (SELECT account_key, database_name, period_id AS month, cost FROM pcost WHERE cost IS NOT NULL),
l AS (
  SELECT c.*, prev.cost AS prev_cost
  FROM c LEFT JOIN c prev ON prev.account_key = c.account_key AND prev.database_name = c.database_name
   AND prev.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
)
SELECT account_key, database_name, month, cost, prev_cost, CAST(cost - prev_cost AS DECIMAL(18,2)) AS change,
       CASE WHEN prev_cost <> 0 THEN CAST(cost AS DOUBLE) / CAST(prev_cost AS DOUBLE) END AS ratio,
       CASE WHEN prev_cost <> 0 THEN CAST(cost AS DOUBLE) / CAST(prev_cost AS DOUBLE) END > 1.5 AS flagged
FROM l"""

CREDIT_RUN_RATE_SQL = f"""WITH {DEFAULT_PARAMS_SQL},
b AS (SELECT as_of, CAST(date_trunc('month', as_of) AS DATE) AS m,
             CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS pm,
             dayofmonth(as_of) AS elapsed, dayofmonth(last_day(as_of)) AS days FROM p),
dm AS (SELECT DISTINCT w.* FROM warehouse_metering w, b
       WHERE w.start_time >= CAST(b.pm AS TIMESTAMP) AND w.start_time < CAST(b.as_of + 1 AS TIMESTAMP)),
names AS (SELECT DISTINCT account_key, database_name FROM database_catalog),
per_db AS (
  SELECT n.account_key, n.database_name,
         sum(CASE WHEN d.start_time >= CAST(b.m AS TIMESTAMP) THEN d.credits_used END) AS mtd,
         sum(CASE WHEN d.start_time < CAST(b.m AS TIMESTAMP) THEN d.credits_used END) AS prev
  FROM names n JOIN dm d ON d.account_key = n.account_key
   AND d.warehouse_name IN ({warehouse_name_sql('n.database_name', 'SPM')}, {warehouse_name_sql('n.database_name', 'INT')}), b
  GROUP BY ALL
),
r AS (
  SELECT d.account_key, d.database_name, b.m AS month, b.elapsed AS days_elapsed, b.days AS days_in_month,
         coalesce(CAST(round(d.mtd, 2) AS DECIMAL(18,2)), 0.00) AS mtd_credits,
         {half_up_sql('CAST(coalesce(d.mtd, 0) * 1000000000 AS HUGEINT) * b.days', 'b.elapsed * 1000000000')} AS projected_credits,
         coalesce(CAST(round(d.prev, 2) AS DECIMAL(18,2)), 0.00) AS previous_month_credits
  FROM per_db d, b
)
SELECT *, CASE WHEN previous_month_credits <> 0
               THEN CAST(projected_credits - previous_month_credits AS DOUBLE) / CAST(previous_month_credits AS DOUBLE) END AS change,
       previous_month_credits > 0 AND projected_credits > previous_month_credits * 1.2 AS over_run
FROM r"""
