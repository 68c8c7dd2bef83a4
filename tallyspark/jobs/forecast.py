"""Forecast jobs: recurring entries expanded into a daily balance per ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators import recurrence
from tallyspark.plans import forecast as plan
from tallyspark.session import export_dir
from tallyspark.sources.store import export_run, read_export
from tallyspark.sources.tables import Tables

AS_OF = dt.date(2025, 6, 30)
A_YEAR_AGO = dt.date(2024, 6, 30)
YEARS = 3


def _horizon(as_of: dt.date, years: int) -> tuple[dt.date, dt.date]:
    return as_of, recurrence.horizon_end(as_of, recurrence.check_years(years, plan.MAX_YEARS))


def _entries(spark, data_dir):
    t = Tables(spark, data_dir)
    return plan.recurring_entries(t.ledger_txns, t.ledger_shares)


def recurring_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring stored transactions as forecast entries: anchor, interval, subcategory, first share's amount."""
    return _entries(spark, data_dir)


def forecast_horizon(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = 7) -> DataFrame:
    """Forecast window and opening balance per ledger; years are capped at five."""
    return plan.forecast_horizon(Tables(spark, data_dir).fact_balances, as_of, years)


def calendar_spine(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = YEARS) -> DataFrame:
    """One row per ledger with a real balance and day of the forecast horizon."""
    start, end = _horizon(as_of, years)
    return recurrence.calendar_spine(Tables(spark, data_dir).fact_balances, start, end)


def _expand(spark, data_dir, interval, as_of, years):
    start, end = _horizon(as_of, years)
    entries = _entries(spark, data_dir).where(F.col("interval") == interval)
    occ = recurrence.EXPANDERS[interval](entries, start, end)
    return occ.select("ledger_id", "transaction_id", "date", "amount")


def expand_weekly(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = YEARS) -> DataFrame:
    """Occurrences of weekly entries inside the horizon."""
    return _expand(spark, data_dir, "weekly", as_of, years)


def expand_fortnightly(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = YEARS) -> DataFrame:
    """Occurrences of fortnightly entries inside the horizon."""
    return _expand(spark, data_dir, "fortnightly", as_of, years)


def expand_monthly(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = YEARS) -> DataFrame:
    """Occurrences of monthly entries inside the horizon, sticking at the 28th once a month is short."""
    return _expand(spark, data_dir, "monthly", as_of, years)


def expand_yearly(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = YEARS) -> DataFrame:
    """Occurrences of yearly entries inside the horizon; a 29 February anchor falls on 28 February."""
    return _expand(spark, data_dir, "yearly", as_of, years)


def _flows(spark, data_dir, as_of, years):
    start, end = _horizon(as_of, years)
    entries = plan.label_entries(_entries(spark, data_dir), Tables(spark, data_dir).subcategory_dim)
    return plan.daily_flows(plan.occurrences(entries, start, end))


def daily_flows(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = YEARS) -> DataFrame:
    """Forecast incomes, expenses and unpriced occurrences per ledger and day."""
    return _flows(spark, data_dir, as_of, years)


def fill_calendar(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = YEARS) -> DataFrame:
    """Daily flows on each ledger's full forecast calendar, empty days as zero."""
    horizon = plan.forecast_horizon(Tables(spark, data_dir).fact_balances, as_of, years)
    filled = plan.fill_calendar(horizon, _flows(spark, data_dir, as_of, years))
    return filled.drop("opening_balance")


def unpriced_entries(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = YEARS) -> DataFrame:
    """Recurring entries the forecast counts but cannot price, with their occurrences."""
    start, end = _horizon(as_of, years)
    entries = plan.label_entries(_entries(spark, data_dir), Tables(spark, data_dir).subcategory_dim)
    return plan.unpriced_entries(entries, start, end)


def _daily(spark, data_dir, as_of, years, ledger_ids=None):
    t = Tables(spark, data_dir, ledger_ids)
    return plan.forecast(t.ledger_txns, t.ledger_shares, t.subcategory_dim, t.fact_balances, as_of, years)


def forecast_checkpoints(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 7, 1), years: int = YEARS
) -> DataFrame:
    """The forecast balance on its first day, every 1st of a month and its last day."""
    start, end = _horizon(as_of, years)
    return plan.forecast_checkpoints(_daily(spark, data_dir, as_of, years), start, end)


def forecast_anniversaries(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = YEARS) -> DataFrame:
    """The forecast balance on the start day and on each yearly anniversary."""
    return plan.forecast_anniversaries(_daily(spark, data_dir, as_of, years), as_of)


def forecast_shortfalls(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, years: int = YEARS) -> DataFrame:
    """When each ledger's forecast balance first falls below zero, and its lowest point."""
    return plan.forecast_shortfalls(_daily(spark, data_dir, as_of, years))


def forecast_vs_actual(spark: SparkSession, data_dir: str, as_of: dt.date = A_YEAR_AGO) -> DataFrame:
    """A past year's forecast against the income and expenses then recorded, by month."""
    t = Tables(spark, data_dir)
    return plan.forecast_vs_actual(t.ledger_txns, t.ledger_shares, t.subcategory_dim, as_of)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("ledger_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("incomes", T.DecimalType(18, 2)),
        T.StructField("expenses", T.DecimalType(18, 2)),
        T.StructField("n_unpriced", T.LongType()),
        T.StructField("balance", T.DecimalType(18, 2)),
    ]
)


def forecast_balances(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    years: int = YEARS,
    out_dir: str | None = None,
    fmt: str = "parquet",
    ledger_ids: list[int] | None = None,
) -> DataFrame:
    """Daily income, expense and balance forecast of all or some ledgers.

    Writes the daily rows and their checkpoints under the run date (= as_of)
    and returns the daily rows read back; the checkpoints are sampled from the
    stored daily rows, so the forecast is computed once.
    """
    start, end = _horizon(as_of, years)
    root = export_dir(spark, "forecast", out_dir)
    export_run(_daily(spark, data_dir, as_of, years, ledger_ids), f"{root}/daily", as_of, fmt)
    daily = read_export(spark, f"{root}/daily", DAILY_SCHEMA, fmt).where(
        F.col("run_date") == F.lit(as_of)
    ).drop("run_date")
    export_run(plan.forecast_checkpoints(daily, start, end), f"{root}/checkpoints", as_of, fmt)
    return daily


# DuckDB SQL stating what each job returns, used by the tests -----------------
# Occurrences are generated by stepping one period at a time (recursive CTE),
# independently of the closed form used by the jobs.

def _entries_sql() -> str:
    return """
first_share AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ledger_id, transaction_id ORDER BY item_id) AS rn
    FROM ledger_shares) WHERE rn = 1
),
entries AS (
  SELECT t.ledger_id, t.transaction_id, t.txn_date AS anchor, lower(t.repeat_interval) AS interval,
         t.subcategory_id, CAST(f.base_amount AS DECIMAL(18,2)) AS amount
  FROM ledger_txns t
  JOIN first_share f ON f.ledger_id = t.ledger_id AND f.transaction_id = t.transaction_id
  WHERE t.txn_date IS NOT NULL
    AND lower(t.repeat_interval) IN ('weekly', 'fortnightly', 'monthly', 'yearly')
)"""


def _occurrences_sql(start: str, end: str) -> str:
    return _entries_sql() + f""",
steps AS (
  SELECT ledger_id, transaction_id, interval, subcategory_id, amount, anchor, 0 AS k,
         CASE WHEN interval = 'yearly' AND month(anchor) = 2 AND day(anchor) = 29
              THEN make_date(year(anchor), 2, 28) ELSE anchor END AS date,
         false AS stuck
  FROM entries WHERE anchor <= DATE '{end}'
  UNION ALL
  SELECT ledger_id, transaction_id, interval, subcategory_id, amount, anchor, k + 1,
         CASE interval
           WHEN 'weekly' THEN anchor + 7 * (k + 1)
           WHEN 'fortnightly' THEN anchor + 14 * (k + 1)
           WHEN 'monthly' THEN make_date(year(m), month(m),
                CASE WHEN stuck OR day(last_day(m)) < day(anchor) THEN 28 ELSE day(anchor) END)
           ELSE make_date(year(anchor) + k + 1, month(anchor),
                CASE WHEN month(anchor) = 2 AND day(anchor) = 29 THEN 28 ELSE day(anchor) END)
         END,
         stuck OR (interval = 'monthly' AND day(last_day(m)) < day(anchor))
  FROM (SELECT *, CAST(date_trunc('month', anchor) + to_months(CAST(k + 1 AS INTEGER)) AS DATE) AS m
        FROM steps WHERE date <= DATE '{end}')
),
occ AS (
  SELECT ledger_id, transaction_id, interval, subcategory_id, amount, date FROM steps
  WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
)"""


def _flows_sql(start: str, end: str) -> str:
    return _occurrences_sql(start, end) + """,
labelled AS (
  SELECT o.*,
         CASE WHEN d.subcategory_id IS NOT NULL AND o.subcategory_id BETWEEN 100 AND 200 THEN 'Income'
              WHEN d.subcategory_id IS NOT NULL AND o.subcategory_id BETWEEN 1 AND 99 THEN 'Expense'
              WHEN o.interval = 'yearly' THEN 'Income' END AS flow
  FROM occ o LEFT JOIN subcategory_dim d ON d.subcategory_id = o.subcategory_id
),
flows AS (
  SELECT ledger_id, date,
         CAST(sum(CASE WHEN flow = 'Income' THEN coalesce(amount, 0) ELSE 0 END) AS DECIMAL(18,2)) AS incomes,
         CAST(sum(CASE WHEN flow = 'Expense' THEN coalesce(amount, 0) ELSE 0 END) AS DECIMAL(18,2)) AS expenses,
         CAST(sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unpriced
  FROM labelled WHERE flow IS NOT NULL GROUP BY ledger_id, date
)"""


def _balances_sql(start: str, end: str) -> str:
    return _flows_sql(start, end) + f""",
spine AS (
  SELECT b.ledger_id, b.fact_balance, CAST(g.d AS DATE) AS date
  FROM fact_balances b, generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) AS g(d)
),
filled AS (
  SELECT s.ledger_id, s.date, s.fact_balance,
         CAST(coalesce(f.incomes, 0) AS DECIMAL(18,2)) AS incomes,
         CAST(coalesce(f.expenses, 0) AS DECIMAL(18,2)) AS expenses,
         CAST(coalesce(f.n_unpriced, 0) AS BIGINT) AS n_unpriced
  FROM spine s LEFT JOIN flows f ON f.ledger_id = s.ledger_id AND f.date = s.date
),
daily AS (
  SELECT ledger_id, date, incomes, expenses, n_unpriced,
         CAST(fact_balance + sum(CASE WHEN date > DATE '{start}' THEN incomes - expenses ELSE 0 END)
              OVER (PARTITION BY ledger_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DECIMAL(18,2)) AS balance
  FROM filled
)"""


RECURRING_ENTRIES_SQL = "WITH " + _entries_sql() + """
SELECT ledger_id, transaction_id, anchor, interval, subcategory_id, amount FROM entries"""

FORECAST_HORIZON_SQL = """
SELECT ledger_id, DATE '2025-06-30' AS start_date, DATE '2030-06-30' AS end_date,
       CAST(fact_balance AS DECIMAL(18,2)) AS opening_balance
FROM fact_balances"""

CALENDAR_SPINE_SQL = """
SELECT b.ledger_id, CAST(g.d AS DATE) AS date
FROM fact_balances b, generate_series(DATE '2025-06-30', DATE '2028-06-30', INTERVAL 1 DAY) AS g(d)"""


def _expand_sql(interval: str) -> str:
    return "WITH RECURSIVE " + _occurrences_sql("2025-06-30", "2028-06-30") + f"""
SELECT ledger_id, transaction_id, date, amount FROM occ WHERE interval = '{interval}'"""


EXPAND_WEEKLY_SQL = _expand_sql("weekly")
EXPAND_FORTNIGHTLY_SQL = _expand_sql("fortnightly")
EXPAND_MONTHLY_SQL = _expand_sql("monthly")
EXPAND_YEARLY_SQL = _expand_sql("yearly")

DAILY_FLOWS_SQL = "WITH RECURSIVE " + _flows_sql("2025-06-30", "2028-06-30") + " SELECT * FROM flows"

FILL_CALENDAR_SQL = "WITH RECURSIVE " + _balances_sql("2025-06-30", "2028-06-30") + """
SELECT ledger_id, date, incomes, expenses, n_unpriced FROM filled"""

FORECAST_BALANCES_SQL = "WITH RECURSIVE " + _balances_sql("2025-06-30", "2028-06-30") + " SELECT * FROM daily"

FORECAST_CHECKPOINTS_SQL = "WITH RECURSIVE " + _balances_sql("2025-07-01", "2028-07-01") + """
SELECT ledger_id, kind, date, strftime(date, '%d.%m.%Y') AS label, CAST(round_even(balance, 2) AS DECIMAL(18,2)) AS balance
FROM (
  SELECT ledger_id, 'start' AS kind, date, balance FROM daily WHERE date = DATE '2025-07-01'
  UNION ALL
  SELECT ledger_id, 'month', date, balance FROM daily WHERE day(date) = 1
  UNION ALL
  SELECT ledger_id, 'end', date, balance FROM daily WHERE date = DATE '2028-07-01'
)"""

FORECAST_ANNIVERSARIES_SQL = "WITH RECURSIVE " + _balances_sql("2025-06-30", "2028-06-30") + """
SELECT ledger_id, date, balance FROM daily
WHERE date = DATE '2025-06-30' OR (month(date) = 6 AND day(date) = 30)"""

UNPRICED_ENTRIES_SQL = "WITH RECURSIVE " + _flows_sql("2025-06-30", "2028-06-30") + """
SELECT ledger_id, transaction_id, interval, subcategory_id, flow,
       count(*) AS n_occurrences, min(date) AS first_date, max(date) AS last_date
FROM labelled WHERE flow IS NOT NULL AND amount IS NULL
GROUP BY ledger_id, transaction_id, interval, subcategory_id, flow"""

FORECAST_SHORTFALLS_SQL = "WITH RECURSIVE " + _balances_sql("2025-06-30", "2028-06-30") + """
SELECT ledger_id, min(CASE WHEN balance < 0 THEN date END) AS first_negative,
       (SELECT min(e.date) FROM daily e WHERE e.ledger_id = d.ledger_id AND e.balance = min(d.balance)) AS lowest_date,
       min(balance) AS lowest_balance
FROM daily d GROUP BY ledger_id"""

FORECAST_VS_ACTUAL_SQL = "WITH RECURSIVE " + _flows_sql("2024-07-01", "2025-06-30").replace(
    "WHERE t.txn_date IS NOT NULL", "WHERE t.txn_date <= DATE '2024-06-30'"
) + """,
forecast AS (
  SELECT ledger_id, strftime(date, '%Y-%m') AS month, sum(incomes) AS incomes, sum(expenses) AS expenses
  FROM flows GROUP BY ALL
),
actual AS (
  SELECT s.ledger_id, strftime(t.txn_date, '%Y-%m') AS month,
         sum(CASE WHEN t.subcategory_id BETWEEN 101 AND 106 THEN s.base_amount END) AS income,
         sum(CASE WHEN t.subcategory_id BETWEEN 101 AND 106 THEN 0 ELSE s.base_amount END) AS expenses
  FROM ledger_shares s
  JOIN ledger_txns t ON t.ledger_id = s.ledger_id AND t.transaction_id = s.transaction_id
  JOIN subcategory_dim d ON d.subcategory_id = t.subcategory_id
  WHERE s.amount > 0 GROUP BY ALL
),
months AS (
  SELECT l.ledger_id, strftime(g.m, '%Y-%m') AS month
  FROM (SELECT DISTINCT ledger_id FROM ledger_txns) l,
       generate_series(DATE '2024-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS g(m)
)
SELECT m.ledger_id, m.month, coalesce(f.incomes, 0) AS forecast_income, coalesce(f.expenses, 0) AS forecast_expenses,
       coalesce(a.income, 0) AS income, coalesce(a.expenses, 0) AS expenses,
       coalesce(f.incomes, 0) - coalesce(f.expenses, 0) - (coalesce(a.income, 0) - coalesce(a.expenses, 0)) AS balance_error
FROM months m
LEFT JOIN forecast f ON f.ledger_id = m.ledger_id AND f.month = m.month
LEFT JOIN actual a ON a.ledger_id = m.ledger_id AND a.month = m.month"""
