"""Reconciliation jobs: recorded flows and friend debt against the real balance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.plans import currency, taxonomy
from tallyspark.plans import reconcile as plan
from tallyspark.session import ledger_root, new_version_id
from tallyspark.sources.store import VersionWriter, read_version
from tallyspark.sources.tables import Tables

AS_OF = dt.date(2025, 6, 30)

GAPS = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("income", schemas.BASE_MONEY),
        T.StructField("expenses", schemas.BASE_MONEY),
        T.StructField("net_debt", schemas.BASE_MONEY),
        T.StructField("fact_balance", schemas.BASE_MONEY),
        T.StructField("gap", schemas.BASE_MONEY),
    ]
)
ADJUSTMENT = T.StructType(
    [f for f in schemas.LEDGER_TXNS.fields]
    + [T.StructField("user_id", T.LongType()), T.StructField("amount", schemas.MONEY),
       T.StructField("base_amount", schemas.BASE_MONEY)]
)


def ingest_friend_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One signed balance row per entry of each friend's latest record."""
    return plan.friend_balances(Tables(spark, data_dir).friend_feed)


def debt_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend balances netted per ledger and currency into owes, owed and net."""
    return plan.debt_by_currency(plan.friend_balances(Tables(spark, data_dir).friend_feed))


def value_at_latest_rate(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Net friend debt per ledger and currency valued in EUR at the latest known rate."""
    t = Tables(spark, data_dir)
    debt = plan.debt_by_currency(plan.friend_balances(t.friend_feed))
    return plan.value_at_latest_rate(debt, currency.usable_quotes(t.fx_feed), as_of)


def net_debt(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Total friend debt in EUR per ledger; positive means the owner owes."""
    t = Tables(spark, data_dir)
    return plan.net_debt(t.friend_feed, currency.usable_quotes(t.fx_feed), as_of)


def shares_of_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of headers that reconciliation counts as income or expense, labelled."""
    t = Tables(spark, data_dir)
    return plan.shares_of_type(t.ledger_txns, t.ledger_shares)


def income_expense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded EUR income and expenses per ledger under the reconciliation rule."""
    t = Tables(spark, data_dir)
    return plan.income_expense_totals(t.ledger_txns, t.ledger_shares)


def _gaps(t: Tables, as_of):
    return plan.reconcile(
        t.ledger_txns, t.ledger_shares, t.friend_feed, currency.usable_quotes(t.fx_feed), t.fact_balances, as_of
    )


def post_adjustment(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, out_dir: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """The one-time EUR adjustments that book each ledger's non-zero gap, read back
    from the new ledger version whose tables hold them."""
    _, path = run_reconcile(spark, data_dir, as_of, out_dir, version)
    root, version = path.rstrip("/").rsplit("/", 1)
    return read_version(spark, root, version, "adjustments", ADJUSTMENT)


def run_reconcile(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, out_dir: str | None = None,
    version: str | None = None, ledger_ids: list[int] | None = None,
) -> tuple[DataFrame, str]:
    """Reconcile all or some ledgers and book each one's gap, as one new ledger version.

    The version holds the gaps, the booked adjustments, the headers and shares
    with the adjustments appended (on an earlier version only the new rows are
    written; tables of a plain folder are copied once), and the
    subcategory table with 99 and 106 seeded.  Returns (gaps, version path).
    """
    t = Tables(spark, data_dir, ledger_ids)
    writer = VersionWriter(spark, ledger_root(spark, out_dir), version or new_version_id(), data_dir)
    gaps = writer.write("reconcile_gaps", _gaps(t, as_of), GAPS)
    booked = writer.write("adjustments", plan.post_adjustment(gaps, t.ledger_txns, as_of), ADJUSTMENT)
    writer.append("ledger_txns", schemas.conform(booked, schemas.LEDGER_TXNS), schemas.LEDGER_TXNS)
    shares = schemas.conform(booked.withColumn("item_id", F.lit(0).cast("bigint")), schemas.LEDGER_SHARES)
    writer.append("ledger_shares", shares, schemas.LEDGER_SHARES)
    adjustment_ids = [i for i, _ in plan.ADJUSTMENTS.values()]
    writer.write("subcategory_dim", taxonomy.seed_subcategories(t.subcategory_dim, adjustment_ids),
                 schemas.SUBCATEGORY_DIM)
    return gaps, writer.commit()


def reconcile_ledgers(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, out_dir: str | None = None,
    version: str | None = None, ledger_ids: list[int] | None = None,
) -> DataFrame:
    """Gap per real balance of all or some ledgers; each non-zero gap is booked in a new ledger version."""
    gaps, _ = run_reconcile(spark, data_dir, as_of, out_dir, version, ledger_ids)
    return gaps


# DuckDB SQL stating what each job returns, used by the tests -----------------

_DEBT = """
quotes AS (
  SELECT DISTINCT currency, rate_date, CAST(rates['EUR'] AS DECIMAL(18,8)) AS rate
  FROM fx_feed WHERE rates['EUR'] IS NOT NULL AND rates['EUR'] <> 0
),
latest AS (
  SELECT currency, arg_max(rate, rate_date) AS rate FROM quotes
  WHERE rate_date <= DATE '2025-06-30' GROUP BY currency
),
friends AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id, id ORDER BY feed_pos DESC) AS rn
                 FROM friend_feed) WHERE rn = 1
),
balances AS (
  SELECT ledger_id, id AS friend_id, b.currency_code AS currency, TRY_CAST(b.amount AS DECIMAL(18,4)) AS amount
  FROM (SELECT ledger_id, id, unnest(balances) AS b FROM friends)
),
debt AS (
  SELECT ledger_id, currency,
         CAST(sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS DECIMAL(18,4)) AS owes,
         CAST(sum(CASE WHEN amount >= 0 THEN amount ELSE 0 END) AS DECIMAL(18,4)) AS owed
  FROM balances WHERE amount IS NOT NULL GROUP BY ledger_id, currency
),
valued AS (
  SELECT d.ledger_id, d.currency, CAST(d.owes - d.owed AS DECIMAL(18,4)) AS net,
         CAST(CASE WHEN d.currency = 'EUR' THEN 1 ELSE l.rate END AS DECIMAL(18,8)) AS rate
  FROM debt d LEFT JOIN latest l ON l.currency = d.currency
),
valued_base AS (
  SELECT *, CAST(coalesce(net * rate, 0) AS DECIMAL(38,12)) AS net_base FROM valued
),
net AS (
  SELECT f.ledger_id, CAST(coalesce(round_even(sum(v.net_base), 2), 0) AS DECIMAL(18,2)) AS net_debt
  FROM (SELECT DISTINCT ledger_id FROM friend_feed) f
  LEFT JOIN valued_base v ON v.ledger_id = f.ledger_id GROUP BY f.ledger_id
)"""

_TOTALS = """
headers AS (
  SELECT ledger_id, transaction_id,
         CASE WHEN description = 'Income' OR subcategory_id BETWEEN 100 AND 106 THEN 'Income'
              WHEN description <> 'Income' AND NOT (subcategory_id BETWEEN 100 AND 106) THEN 'Expense'
         END AS flow_type
  FROM ledger_txns
),
per_txn AS (
  SELECT ledger_id, transaction_id, sum(coalesce(base_amount, 0)) AS v FROM ledger_shares GROUP BY ALL
),
totals AS (
  SELECT h.ledger_id,
         CAST(coalesce(sum(CASE WHEN flow_type = 'Income' THEN coalesce(v, 0) ELSE 0 END), 0) AS DECIMAL(18,2)) AS income,
         CAST(coalesce(sum(CASE WHEN flow_type = 'Expense' THEN coalesce(v, 0) ELSE 0 END), 0) AS DECIMAL(18,2)) AS expenses
  FROM headers h LEFT JOIN per_txn p ON p.ledger_id = h.ledger_id AND p.transaction_id = h.transaction_id
  GROUP BY h.ledger_id
)"""

_GAPS = _DEBT + "," + _TOTALS + """,
gaps AS (
  SELECT b.ledger_id, coalesce(t.income, 0) AS income, coalesce(t.expenses, 0) AS expenses,
         coalesce(n.net_debt, 0) AS net_debt, CAST(b.fact_balance AS DECIMAL(18,2)) AS fact_balance,
         CAST(coalesce(t.income, 0) - coalesce(t.expenses, 0) + coalesce(n.net_debt, 0) - b.fact_balance
              AS DECIMAL(18,2)) AS gap
  FROM fact_balances b
  LEFT JOIN totals t ON t.ledger_id = b.ledger_id
  LEFT JOIN net n ON n.ledger_id = b.ledger_id
)"""

INGEST_FRIEND_BALANCES_SQL = "WITH " + _DEBT + " SELECT * FROM balances"

DEBT_BY_CURRENCY_SQL = "WITH " + _DEBT + """
SELECT ledger_id, currency, owes, owed, CAST(owes - owed AS DECIMAL(18,4)) AS net FROM debt"""

VALUE_AT_LATEST_RATE_SQL = "WITH " + _DEBT + " SELECT ledger_id, currency, net, rate, net_base FROM valued_base"

NET_DEBT_SQL = "WITH " + _DEBT + " SELECT * FROM net"

SHARES_OF_TYPE_SQL = "WITH " + _TOTALS + """
SELECT s.*, h.flow_type FROM ledger_shares s
JOIN headers h ON h.ledger_id = s.ledger_id AND h.transaction_id = s.transaction_id
WHERE h.flow_type IS NOT NULL"""

INCOME_EXPENSE_TOTALS_SQL = "WITH " + _TOTALS + " SELECT * FROM totals"

RECONCILE_LEDGERS_SQL = "WITH " + _GAPS + " SELECT * FROM gaps"

POST_ADJUSTMENT_SQL = "WITH " + _GAPS + """,
base AS (SELECT ledger_id, least(0, min(transaction_id)) AS m FROM ledger_txns GROUP BY ledger_id)
SELECT g.ledger_id, coalesce(b.m, 0) - 1 AS transaction_id, DATE '2025-06-30' AS txn_date,
       CAST(NULL AS BIGINT) AS group_id,
       CAST(CASE WHEN g.gap > 0 THEN 99 ELSE 106 END AS INTEGER) AS subcategory_id,
       CASE WHEN g.gap > 0 THEN 'Unrecorded Expense' ELSE 'Unrecorded Income' END AS description,
       'EUR' AS currency, 'One-time' AS repeat_interval, TIMESTAMP '2025-06-30 00:00:00' AS updated_at,
       g.ledger_id AS user_id, CAST(abs(g.gap) AS DECIMAL(18,4)) AS amount,
       CAST(abs(g.gap) AS DECIMAL(18,2)) AS base_amount
FROM gaps g LEFT JOIN base b ON b.ledger_id = g.ledger_id
WHERE g.gap <> 0"""
