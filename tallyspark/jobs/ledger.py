"""Jobs over the stored ledger: joins, checks, the three classification rules,
and storing a new version of the header table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas
from tallyspark.operators.sizing import parts_for
from tallyspark.plans import ledger as plan
from tallyspark.plans import suggest
from tallyspark.plans.currency import normalize_currency, usable_quotes
from tallyspark.plans.settle import group_positions, settling_payments
from tallyspark.session import ledger_root, new_version_id
from tallyspark.sources.store import VersionWriter, read_version, write_version
from tallyspark.sources.tables import Tables

#: Shares in a task that works out what everyone bears; it sorts them several times.
SHARES = 500_000


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored shares joined to their transaction headers."""
    t = Tables(spark, data_dir)
    return plan.ledger_lines(t.ledger_txns, t.ledger_shares)


def orphan_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored shares whose transaction header is missing."""
    t = Tables(spark, data_dir)
    return plan.orphan_shares(t.ledger_txns, t.ledger_shares)


def headers_without_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transaction headers that have no shares."""
    t = Tables(spark, data_dir)
    return plan.headers_without_shares(t.ledger_txns, t.ledger_shares)


def paid_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored shares with a positive amount (payers only)."""
    return plan.paid_shares(Tables(spark, data_dir).ledger_shares)


def first_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first share (lowest item id) of each stored transaction, as the forecast uses it."""
    return plan.first_share(Tables(spark, data_dir).ledger_shares)


def classify_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored header labelled by the reconciliation rule."""
    return plan.classify_reconcile(Tables(spark, data_dir).ledger_txns)


def classify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored headers with a known subcategory, labelled by the report rule."""
    t = Tables(spark, data_dir)
    return plan.classify_report(t.ledger_txns, t.subcategory_dim)


def classify_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored header labelled by the forecast rule."""
    t = Tables(spark, data_dir)
    return plan.classify_forecast(t.ledger_txns, t.subcategory_dim)


def write_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the header table as a new typed version and read it back."""
    root, version = ledger_root(spark, out_dir), new_version_id()
    txns = Tables(spark, data_dir).ledger_txns
    write_version(spark, root, version, {"ledger_txns": (txns, schemas.LEDGER_TXNS)})
    return read_version(spark, root, version, "ledger_txns", schemas.LEDGER_TXNS)


def cluster_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None, buckets: int = 64
) -> str:
    """Store headers and shares side by side, by hash of the transaction key, as a new version.

    Jobs that read this version join the two tables without shuffling either.  It pays off when
    several jobs read one state; a sync on it writes buckets of ledgers again.  Aim at
    100 to 200 MB of shares per bucket.  Returns the version's folder.
    """
    t = Tables(spark, data_dir)
    writer = VersionWriter(spark, ledger_root(spark, out_dir), version or new_version_id(), data_dir)
    writer.cluster("ledger_txns", t.ledger_txns, schemas.LEDGER_TXNS, buckets)
    writer.cluster("ledger_shares", t.ledger_shares, schemas.LEDGER_SHARES, buckets)
    return writer.commit()


def group_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every participant has paid in each group of a ledger, in EUR, with names."""
    t = Tables(spark, data_dir)
    return plan.group_costs(t.ledger_txns, t.ledger_shares, t.group_dim, t.user_dim)


def settle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who should pay whom in each group, in EUR, so that every expense is borne in equal parts."""
    t = Tables(spark, data_dir)
    shares = t.ledger_shares.repartition(parts_for(t.ledger_shares, SHARES), *plan.K)
    priced = normalize_currency(t.ledger_txns, shares, usable_quotes(t.fx_feed))
    return settling_payments(group_positions(t.ledger_txns, priced))


def suggest_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A likely subcategory for every expense that the report drops for want of one."""
    t = Tables(spark, data_dir)
    return suggest.suggest_subcategories(t.ledger_txns, t.ledger_shares, t.subcategory_dim)


# DuckDB SQL stating what each job returns, used by the tests -----------------

LEDGER_LINES_SQL = """
SELECT s.ledger_id, s.transaction_id, s.item_id, s.user_id, s.amount, s.base_amount,
       t.txn_date, t.currency, t.subcategory_id, t.description, t.repeat_interval
FROM ledger_shares s
JOIN ledger_txns t ON t.ledger_id = s.ledger_id AND t.transaction_id = s.transaction_id"""

ORPHAN_SHARES_SQL = """
SELECT * FROM ledger_shares s WHERE NOT EXISTS (
  SELECT 1 FROM ledger_txns t WHERE t.ledger_id = s.ledger_id AND t.transaction_id = s.transaction_id)"""

HEADERS_WITHOUT_SHARES_SQL = """
SELECT * FROM ledger_txns t WHERE NOT EXISTS (
  SELECT 1 FROM ledger_shares s WHERE t.ledger_id = s.ledger_id AND t.transaction_id = s.transaction_id)"""

PAID_SHARES_SQL = "SELECT * FROM ledger_shares WHERE amount > 0"

FIRST_SHARE_SQL = """
SELECT ledger_id, transaction_id, item_id, user_id, amount, base_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY ledger_id, transaction_id ORDER BY item_id) AS rn
  FROM ledger_shares) WHERE rn = 1"""

CLASSIFY_RECONCILE_SQL = """
SELECT ledger_id, transaction_id,
       CASE WHEN description = 'Income' OR subcategory_id BETWEEN 100 AND 106 THEN 'Income'
            WHEN description <> 'Income' AND NOT (subcategory_id BETWEEN 100 AND 106) THEN 'Expense'
       END AS flow_type
FROM ledger_txns"""

CLASSIFY_REPORT_SQL = """
SELECT ledger_id, transaction_id,
       CASE WHEN subcategory_id BETWEEN 101 AND 106 THEN 'Income' ELSE 'Expense' END AS flow_type
FROM ledger_txns WHERE subcategory_id IN (SELECT subcategory_id FROM subcategory_dim)"""

CLASSIFY_FORECAST_SQL = """
SELECT t.ledger_id, t.transaction_id,
       CASE WHEN d.subcategory_id IS NOT NULL AND t.subcategory_id BETWEEN 100 AND 200 THEN 'Income'
            WHEN d.subcategory_id IS NOT NULL AND t.subcategory_id BETWEEN 1 AND 99 THEN 'Expense'
            WHEN lower(t.repeat_interval) = 'yearly' THEN 'Income' END AS flow_type
FROM ledger_txns t LEFT JOIN subcategory_dim d ON d.subcategory_id = t.subcategory_id"""

WRITE_LEDGER_SQL = "SELECT * FROM ledger_txns"

GROUP_COSTS_SQL = """
SELECT s.ledger_id, t.group_id, s.user_id, g.group_name, u.name AS user_name,
       coalesce(sum(s.base_amount), 0) AS paid,
       count(*) FILTER (s.base_amount IS NULL AND s.amount IS DISTINCT FROM 0) AS n_unpriced
FROM ledger_shares s
JOIN ledger_txns t ON t.ledger_id = s.ledger_id AND t.transaction_id = s.transaction_id
LEFT JOIN group_dim g ON g.ledger_id = t.ledger_id AND g.group_id = t.group_id
LEFT JOIN user_dim u ON u.ledger_id = s.ledger_id AND u.user_id = s.user_id
WHERE t.group_id IS NOT NULL
GROUP BY s.ledger_id, t.group_id, s.user_id, g.group_name, u.name"""
