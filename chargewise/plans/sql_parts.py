"""Shared pieces of the reference SQL that the jobs are tested against.

The reference queries restate each job's result in plain DuckDB SQL over the
same tables (registered as views under their table names).  They follow the
jobs' defaults: the as-of day is the last usage day loaded, and the period is
the calendar month before it.
"""

from chargewise.functions.numeric import GB, half_up_sql

# Default parameters: as-of day, previous calendar month, its day count.
DEFAULT_PARAMS_SQL = """p AS (
  SELECT as_of, start_d, end_d, CAST(end_d - start_d + 1 AS BIGINT) AS days
  FROM (SELECT as_of,
               CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS start_d,
               CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE) AS end_d
        FROM (SELECT max(usage_date) AS as_of FROM storage_history))
)"""

# The current storage row per database id and day: latest load, then the larger total.
CURRENT_STORAGE_SQL = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY account_key, database_id, usage_date
      ORDER BY loaded_at DESC,
               average_database_bytes + average_failsafe_bytes DESC NULLS LAST,
               average_database_bytes DESC NULLS LAST,
               average_failsafe_bytes DESC NULLS LAST,
               database_name DESC NULLS LAST) AS rn
    FROM storage_history)
  WHERE rn = 1
)"""

# Metering with exact repeats removed.
DISTINCT_METERING_SQL = "dm AS (SELECT DISTINCT * FROM warehouse_metering)"

# Compressed GB per database name on the as-of day.
SNAPSHOT_SQL = f"""snap AS (
  SELECT account_key, database_name, any_value(p.as_of) AS report_date,
         {half_up_sql('sum(average_database_bytes + average_failsafe_bytes)', str(GB))} AS compressed_gb
  FROM cur, p WHERE usage_date = p.as_of
  GROUP BY account_key, database_name
)"""

# Average daily GB per database name over the period.
PERIOD_AVERAGE_SQL = f"""avg_storage AS (
  SELECT account_key, database_name,
         {half_up_sql('sum(average_database_bytes + average_failsafe_bytes)', f'{GB} * any_value(p.days)')} AS avg_daily_storage_gb
  FROM cur, p WHERE usage_date BETWEEN p.start_d AND p.end_d
  GROUP BY account_key, database_name
)"""

# Credits per warehouse over the period, rounded half up.
PERIOD_CREDITS_SQL = """wc AS (
  SELECT account_key, warehouse_name,
         coalesce(CAST(round(sum(credits_used), 2) AS DECIMAL(18,2)), 0.00) AS credits,
         count(*) AS intervals
  FROM dm, p
  WHERE start_time >= CAST(p.start_d AS TIMESTAMP) AND start_time < CAST(p.end_d + 1 AS TIMESTAMP)
  GROUP BY account_key, warehouse_name
)"""


def tokens(name: str) -> str:
    return f"string_split({name}, '_')"


def warehouse_name_sql(name: str, cls: str) -> str:
    """The warehouse of class ``cls`` for a database name: the class inserted before the last token."""
    t = tokens(name)
    return f"array_to_string(list_concat({t}[1:len({t}) - 1], ['{cls}'], {t}[-1:]), '_')"


def customer_sql(name: str) -> str:
    return f"{tokens(name)}[-1]"


def account_type_sql(name: str) -> str:
    t = tokens(name)
    return f"CASE WHEN len({t}) >= 2 THEN {t}[-2] END"


# Priced rows per database (the single-period cost), given p, cur, dm, snap, avg_storage and wc.
MONTHLY_COST_SQL = f"""cost AS (
  SELECT s.report_date, a.account_id, s.account_key,
         {customer_sql('s.database_name')} AS customer,
         {account_type_sql('s.database_name')} AS account_type,
         s.database_name, v.avg_daily_storage_gb,
         coalesce(ws.credits, 0.00) AS spm_credits,
         coalesce(wi.credits, 0.00) AS int_credits,
         CAST(round((coalesce(ws.credits, 0.00) + coalesce(wi.credits, 0.00)) * 3.52
                    + v.avg_daily_storage_gb * 0.023, 2) AS DECIMAL(18,2)) AS cost
  FROM snap s
  JOIN avg_storage v USING (account_key, database_name)
  JOIN accounts a ON a.account_key = s.account_key
  LEFT JOIN wc ws ON ws.account_key = s.account_key AND ws.warehouse_name = {warehouse_name_sql('s.database_name', 'SPM')}
  LEFT JOIN wc wi ON wi.account_key = s.account_key AND wi.warehouse_name = {warehouse_name_sql('s.database_name', 'INT')}
)"""

COST_PREFIX_SQL = ",\n".join(
    [DEFAULT_PARAMS_SQL, CURRENT_STORAGE_SQL, DISTINCT_METERING_SQL, SNAPSHOT_SQL, PERIOD_AVERAGE_SQL, PERIOD_CREDITS_SQL, MONTHLY_COST_SQL]
)
