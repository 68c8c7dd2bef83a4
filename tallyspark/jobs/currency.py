"""Currency jobs: EUR rates from the landed feed and EUR base amounts of shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas
from tallyspark.plans import currency as plan
from tallyspark.plans.ledger import ledger_lines
from tallyspark.session import ledger_root, new_version_id
from tallyspark.sources.store import VersionWriter, ledger_bucket
from tallyspark.sources.tables import Tables


def ingest_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One EUR rate per (currency, date) from responses that carry one."""
    return plan.usable_quotes(Tables(spark, data_dir).fx_feed)


def required_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-EUR (currency, date) pairs of the joined lines that need a rate, with their line counts."""
    t = Tables(spark, data_dir)
    return plan.required_rates(ledger_lines(t.ledger_txns, t.ledger_shares))


def rates_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each needed (currency, date), the latest usable quote on or before the date, if any."""
    t = Tables(spark, data_dir)
    required = plan.required_rates(ledger_lines(t.ledger_txns, t.ledger_shares))
    return plan.rates_as_of(required, plan.usable_quotes(t.fx_feed))


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Needed (currency, date) pairs with no usable quote on or before the date."""
    t = Tables(spark, data_dir)
    required = plan.required_rates(ledger_lines(t.ledger_txns, t.ledger_shares))
    return plan.missing_rates(required, plan.usable_quotes(t.fx_feed))


def convert_to_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each share with a header, valued in EUR at its date's rate, without touching stored values."""
    t = Tables(spark, data_dir)
    return plan.convert_to_base(t.ledger_txns, t.ledger_shares, plan.usable_quotes(t.fx_feed))


def unpriced_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares normalisation cannot price, per ledger, currency and reason."""
    t = Tables(spark, data_dir)
    return plan.unpriced_shares(t.ledger_txns, t.ledger_shares, plan.usable_quotes(t.fx_feed))


def normalize_currency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Set every share's base amount and store the shares table as a new version.

    A version keeps the quotes it was priced with.  Later runs on it price and write only the
    buckets of ledgers that new or changed quotes, or shares without a value, affect.
    """
    t = Tables(spark, data_dir)
    writer = VersionWriter(spark, ledger_root(spark, out_dir), version or new_version_id(), data_dir)
    quotes = writer.write("priced_quotes", plan.usable_quotes(t.fx_feed), schemas.FX_RATES)
    txns, buckets = t.ledger_txns, None
    if writer.earlier_parts("priced_quotes"):
        ledgers = plan.ledgers_to_price(txns, t.ledger_shares, t.priced_quotes, quotes)
        buckets = [r[0] for r in ledgers.select(ledger_bucket()).distinct().collect()]
    shares = writer.open_buckets("ledger_shares", schemas.LEDGER_SHARES, buckets)
    writer.rewrite("ledger_shares", plan.normalize_currency(txns, shares, quotes), schemas.LEDGER_SHARES)
    return Tables(spark, writer.commit()).ledger_shares


# DuckDB SQL stating what each job returns, used by the tests -----------------

_QUOTES = """
quotes AS (
  SELECT DISTINCT currency, rate_date, CAST(rates['EUR'] AS DECIMAL(18,8)) AS rate
  FROM fx_feed WHERE rates['EUR'] IS NOT NULL AND rates['EUR'] <> 0
)"""

_REQUIRED = _QUOTES + """,
lines AS (
  SELECT s.*, t.txn_date, t.currency
  FROM ledger_shares s
  JOIN ledger_txns t ON t.ledger_id = s.ledger_id AND t.transaction_id = s.transaction_id
),
required AS (
  SELECT currency, txn_date, count(*) AS n_shares FROM lines
  WHERE currency <> 'EUR' AND txn_date IS NOT NULL GROUP BY currency, txn_date
),
resolved AS (
  SELECT r.currency, r.txn_date, q.rate_date AS quote_date, q.rate
  FROM required r ASOF LEFT JOIN quotes q ON q.currency = r.currency AND r.txn_date >= q.rate_date
)"""

INGEST_FX_RATES_SQL = "WITH " + _QUOTES + " SELECT * FROM quotes"

REQUIRED_RATES_SQL = "WITH " + _REQUIRED + " SELECT currency, txn_date, n_shares FROM required"

RATES_AS_OF_SQL = "WITH " + _REQUIRED + " SELECT currency, txn_date, quote_date, rate FROM resolved"

MISSING_RATES_SQL = "WITH " + _REQUIRED + """
SELECT r.currency, r.txn_date, r.n_shares FROM required r
JOIN resolved x ON x.currency = r.currency AND x.txn_date = r.txn_date
WHERE x.rate IS NULL"""

_PRICED = _QUOTES + """,
joined AS (
  SELECT s.*, t.txn_date, t.currency, t.transaction_id IS NOT NULL AS has_header
  FROM ledger_shares s
  LEFT JOIN ledger_txns t ON t.ledger_id = s.ledger_id AND t.transaction_id = s.transaction_id
),
priced AS (
  SELECT j.*,
         CASE WHEN j.txn_date IS NULL THEN NULL
              WHEN j.currency = 'EUR' THEN CAST(round_even(j.amount, 2) AS DECIMAL(18,2))
              ELSE CAST(round_even(j.amount * q.rate, 2) AS DECIMAL(18,2)) END AS new_base
  FROM joined j ASOF LEFT JOIN quotes q ON q.currency = j.currency AND j.txn_date >= q.rate_date
)"""

CONVERT_TO_BASE_SQL = "WITH " + _PRICED + """
SELECT ledger_id, transaction_id, item_id, currency, new_base FROM priced WHERE has_header"""

NORMALIZE_CURRENCY_SQL = "WITH " + _PRICED + """
SELECT ledger_id, transaction_id, item_id, user_id, amount,
       coalesce(new_base, base_amount) AS base_amount
FROM priced"""

UNPRICED_SHARES_SQL = "WITH " + _QUOTES + """,
joined AS (
  SELECT s.*, t.txn_date, t.currency, t.transaction_id IS NOT NULL AS has_header
  FROM ledger_shares s
  LEFT JOIN ledger_txns t ON t.ledger_id = s.ledger_id AND t.transaction_id = s.transaction_id
),
rated AS (
  SELECT j.*, q.rate FROM joined j
  ASOF LEFT JOIN quotes q ON q.currency = j.currency AND j.txn_date >= q.rate_date
),
reasons AS (
  SELECT *, CASE WHEN NOT has_header THEN 'no header'
                 WHEN amount IS NULL THEN 'no amount'
                 WHEN txn_date IS NULL THEN 'no date'
                 WHEN currency <> 'EUR' AND rate IS NULL THEN 'no quote' END AS reason
  FROM rated
)
SELECT ledger_id, currency, reason, count(*) AS n_shares, count(base_amount) AS n_keeping_base
FROM reasons WHERE reason IS NOT NULL GROUP BY ledger_id, currency, reason"""
