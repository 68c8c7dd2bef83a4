"""Income jobs: validate typed entries, reject with reasons, post the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.plans import income as plan
from tallyspark.plans import taxonomy
from tallyspark.session import ledger_root, new_version_id
from tallyspark.sources.store import VersionWriter
from tallyspark.sources.tables import Tables

POSTED = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("subcategory_id", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("repeat_interval", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount", schemas.MONEY),
        T.StructField("base_amount", schemas.BASE_MONEY),
    ]
)
REJECTED = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)
VALID_COLUMNS = ["ledger_id", "entry_id", "subcategory_id", "amount", "txn_date", "repeat_interval"]


def _parsed(spark, data_dir):
    return plan.parse_entries(Tables(spark, data_dir).income_entries)


def validate_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed income entries that pass every check, in typed form."""
    return plan.valid_income(_parsed(spark, data_dir)).select(*VALID_COLUMNS)


def reject_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed income entries that fail a check, with every failed field."""
    return plan.rejected_income(_parsed(spark, data_dir))


def allocate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative transaction ids for the valid income entries, below every stored id of their ledger."""
    valid = plan.valid_income(_parsed(spark, data_dir))
    ids = plan.allocate_ids(valid, Tables(spark, data_dir).ledger_txns)
    return ids.select("ledger_id", "entry_id", "transaction_id")


def record_income(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Post every valid entry once and reject the others, as one new ledger version.

    A version remembers the ids of the entries posted so far, and later runs on it skip
    them: running again posts only entries that landed since.

    The version holds the headers and shares with the posted rows appended
    (on an earlier version only the new rows are written; tables of a plain folder are copied once),
    the subcategory and category tables with the income ids seeded, the
    rejected entries with their reasons, and the posted rows themselves, which
    are returned.
    """
    t = Tables(spark, data_dir)
    writer = VersionWriter(spark, ledger_root(spark, out_dir), version or new_version_id(), data_dir)
    entries, before = t.income_entries, writer.earlier_parts("posted_entries")
    if before:
        entries = plan.not_posted(entries, t.posted_entries)
    parsed = plan.parse_entries(entries)
    posted = writer.write("income_posted", plan.post_income(plan.valid_income(parsed), t.ledger_txns), POSTED)
    writer.write("income_rejected", plan.rejected_income(parsed), REJECTED)
    writer.append("posted_entries", posted, schemas.POSTED_ENTRIES, before)
    writer.append("ledger_txns", plan.posted_headers(posted), schemas.LEDGER_TXNS)
    writer.append("ledger_shares", plan.posted_shares(posted), schemas.LEDGER_SHARES)
    income_ids = [i for i, _ in plan.INCOME_SUBCATEGORIES]
    writer.write("subcategory_dim", taxonomy.seed_subcategories(t.subcategory_dim, income_ids), schemas.SUBCATEGORY_DIM)
    writer.write("category_dim", taxonomy.seed_categories(t.category_dim), schemas.CATEGORY_DIM)
    writer.commit()
    return posted


# DuckDB SQL stating what each job returns, used by the tests -----------------

_PARSED = r"""
trimmed AS (
  SELECT ledger_id, entry_id, entered_at, trim(category_raw) AS c, trim(amount_raw) AS a,
         trim(date_raw) AS d, trim(interval_raw) AS i
  FROM income_entries
),
parsed AS (
  SELECT ledger_id, entry_id, entered_at,
         CAST(CASE WHEN regexp_full_match(c, '[0-9]+') AND TRY_CAST(c AS INTEGER) BETWEEN 101 AND 105
                   THEN TRY_CAST(c AS INTEGER)
                   WHEN lower(c) = 'salary' THEN 101 WHEN lower(c) = 'business' THEN 102
                   WHEN lower(c) = 'gifts' THEN 103 WHEN lower(c) = 'grants' THEN 104
                   WHEN lower(c) = 'other' THEN 105 END AS INTEGER) AS subcategory_id,
         CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(round_even(TRY_CAST(a AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS amount,
         CASE WHEN regexp_full_match(d, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(d, '%d.%m.%Y') AS DATE) END AS txn_date,
         CASE lower(i) WHEN 'one-time' THEN 'One-time' WHEN 'weekly' THEN 'Weekly'
              WHEN 'fortnightly' THEN 'Fortnightly' WHEN 'monthly' THEN 'Monthly'
              WHEN 'yearly' THEN 'Yearly' END AS repeat_interval
  FROM trimmed
),
checked AS (
  SELECT *, list_filter([
           CASE WHEN subcategory_id IS NULL THEN 'category' END,
           CASE WHEN amount IS NULL THEN 'amount' END,
           CASE WHEN txn_date IS NULL THEN 'date' END,
           CASE WHEN repeat_interval IS NULL THEN 'interval' END], lambda x: x IS NOT NULL) AS reasons
  FROM parsed
),
valid AS (SELECT * FROM checked WHERE len(reasons) = 0),
base AS (SELECT ledger_id, least(0, min(transaction_id)) AS m FROM ledger_txns GROUP BY ledger_id),
allocated AS (
  SELECT v.*, coalesce(b.m, 0) - row_number() OVER (PARTITION BY v.ledger_id ORDER BY v.entry_id) AS transaction_id
  FROM valid v LEFT JOIN base b ON b.ledger_id = v.ledger_id
)"""

VALIDATE_INCOME_SQL = "WITH " + _PARSED + """
SELECT ledger_id, entry_id, subcategory_id, amount, txn_date, repeat_interval FROM valid"""

REJECT_INCOME_SQL = "WITH " + _PARSED + """
SELECT ledger_id, entry_id, reasons FROM checked WHERE len(reasons) > 0"""

ALLOCATE_IDS_SQL = "WITH " + _PARSED + " SELECT ledger_id, entry_id, transaction_id FROM allocated"

RECORD_INCOME_SQL = "WITH " + _PARSED + """
SELECT ledger_id, entry_id, transaction_id, txn_date, CAST(NULL AS BIGINT) AS group_id, subcategory_id,
       CASE subcategory_id WHEN 101 THEN 'Salary' WHEN 102 THEN 'Business' WHEN 103 THEN 'Gifts'
            WHEN 104 THEN 'Grants' WHEN 105 THEN 'Other' END AS description,
       'EUR' AS currency, repeat_interval, entered_at AS updated_at, ledger_id AS user_id,
       CAST(amount AS DECIMAL(18,4)) AS amount, amount AS base_amount
FROM allocated"""
