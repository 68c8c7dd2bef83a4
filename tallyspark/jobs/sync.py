"""Sync jobs: the landed expense feed merged into the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.plans import sync as plan
from tallyspark.plans import taxonomy
from tallyspark.plans.taxonomy import subcategory_lookup
from tallyspark.session import ledger_root, new_version_id
from tallyspark.sources.store import VersionWriter, ledger_bucket, read_version
from tallyspark.sources.tables import Tables

CURRENT_COLUMNS = [
    "ledger_id", "id", "feed_pos", "date", "group_id", "description", "currency_code",
    "repeat_interval", "updated_at", "deleted", "n_versions",
]


def _current(spark, data_dir, columns=None):
    """Current records of the feed; with ``columns`` only those, the keys and the deletion state."""
    feed = Tables(spark, data_dir).expense_feed
    if columns is not None:
        feed = feed.select("ledger_id", "id", "feed_pos", "deleted_at", *columns)
    return plan.current_records(feed)


def current_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expense's latest delivered record with its deletion state."""
    feed = Tables(spark, data_dir).expense_feed
    return plan.current_records(feed, count_versions=True).select(*CURRENT_COLUMNS)


def live_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed expense records that are not soft-deleted, each copy counted once."""
    return plan.live_expenses(Tables(spark, data_dir).expense_feed)


def feed_page(spark: SparkSession, data_dir: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """The first records of each ledger's expense feed in delivery order, one page."""
    return plan.feed_page(Tables(spark, data_dir).expense_feed, limit, offset)


def resolve_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subcategory id for each subcategory name used in the expense feed."""
    t = Tables(spark, data_dir)
    return plan.resolve_subcategory(t.expense_feed, t.category_feed)


def normalize_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction headers from the live current expense records."""
    t = Tables(spark, data_dir)
    return plan.normalize_expenses(plan.live(_current(spark, data_dir)), subcategory_lookup(t.category_feed))


def explode_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """One share per participant of each live current expense record."""
    return plan.explode_shares(plan.live(_current(spark, data_dir, ["users"])))


def stale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feed transactions of synced ledgers that the feed no longer holds as live."""
    return plan.stale_ids(Tables(spark, data_dir).ledger_txns, _current(spark, data_dir, []))


STALE = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def propagate_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Stale headers removed with their shares, stored as one new version with
    the stale ids (computed once, then applied to both tables).  Returns the shares."""
    t = Tables(spark, data_dir)
    writer = VersionWriter(spark, ledger_root(spark, out_dir), version or new_version_id(), data_dir)
    stale = writer.write("stale_ids", plan.stale_ids(t.ledger_txns, _current(spark, data_dir, [])), STALE)
    keys = stale.select("ledger_id", "transaction_id")
    writer.write("ledger_txns", t.ledger_txns.join(keys, ["ledger_id", "transaction_id"], "left_anti"),
                 schemas.LEDGER_TXNS)
    shares = writer.write("ledger_shares", t.ledger_shares.join(keys, ["ledger_id", "transaction_id"], "left_anti"),
                          schemas.LEDGER_SHARES)
    writer.commit()
    return shares


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored headers inserted or replaced by the live current records, nothing deleted."""
    t = Tables(spark, data_dir)
    return plan.upsert_transactions(t.ledger_txns, _current(spark, data_dir), subcategory_lookup(t.category_feed))


def replace_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored shares of each live synced transaction replaced by its feed shares."""
    t = Tables(spark, data_dir)
    return plan.replace_shares(t.ledger_shares, _current(spark, data_dir, ["users"]))


CURRENT_RECORDS = T.StructType(
    list(schemas.EXPENSE_FEED.fields) + [T.StructField("deleted", T.BooleanType())]
)


def feed_positions(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """How far each ledger's feed goes, and a hash of the subcategory names that its records are given."""
    names = F.sort_array(F.collect_list(F.struct("name", "subcategory_id")))
    taxonomy = lookup.agg(F.xxhash64(names).alias("taxonomy")).scalar()
    return records.groupBy("ledger_id").agg(F.max("feed_pos").alias("feed_pos")).withColumn("taxonomy", taxonomy)


def merge_feed(
    writer: VersionWriter, records: DataFrame, ledger_ids: list[int] | None = None, latest=plan.current_records
) -> tuple[DataFrame, DataFrame]:
    """Merge feed ``records`` into the headers and shares of a new version.

    A version knows how far it has merged each ledger's feed.  Later syncs on it merge only
    ledgers with newer records, and write only the buckets that hold them; all ledgers are
    merged again if subcategory names have changed.  ``ledger_ids`` names the ledgers
    instead.  The current records (``latest`` of the records) are stored first, because the merge reads them five
    times.  Returns the headers before and after, of the buckets written."""
    spark, t = writer.spark, Tables(writer.spark, writer.source)
    lookup = subcategory_lookup(t.category_feed)
    positions, ledgers = feed_positions(records, lookup), None
    if writer.earlier_parts("synced_feed"):
        if ledger_ids is not None:
            chosen = F.col("ledger_id").isin(ledger_ids)
            positions = t.synced_feed.where(~chosen).unionByName(positions.where(chosen))
        positions = writer.write("synced_feed", positions, schemas.SYNCED_FEED)
        ledgers = positions.join(t.synced_feed, schemas.SYNCED_FEED.names, "left_anti").select("ledger_id")
        records = records.join(ledgers, "ledger_id", "left_semi") if ledger_ids is None else records
    else:
        writer.write("synced_feed", positions, schemas.SYNCED_FEED)
    if ledger_ids is not None:
        ledgers = spark.createDataFrame([(i,) for i in ledger_ids], "ledger_id long")
    current = writer.write("feed_current", latest(records), CURRENT_RECORDS)
    buckets = None if ledgers is None else {r[0] for r in ledgers.select(ledger_bucket()).distinct().collect()}
    before = writer.open_buckets("ledger_txns", schemas.LEDGER_TXNS, buckets)
    shares = writer.open_buckets("ledger_shares", schemas.LEDGER_SHARES, buckets)
    txns, shares = plan.apply_current_records(before, shares, current, lookup, ledgers)
    writer.rewrite("ledger_shares", shares, schemas.LEDGER_SHARES)
    return before, writer.rewrite("ledger_txns", txns, schemas.LEDGER_TXNS)


def store_sync(
    spark: SparkSession,
    data_dir: str,
    records: DataFrame,
    out_dir: str | None = None,
    version: str | None = None,
    latest=plan.current_records,
) -> tuple[str, str]:
    """Merge feed records into the stored ledger as one new version, committed only
    after both tables are written.  Returns (root, version)."""
    writer = VersionWriter(spark, ledger_root(spark, out_dir), version or new_version_id(), data_dir)
    merge_feed(writer, records, latest=latest)
    writer.commit()
    return writer.root, writer.version


def run_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> tuple[str, str]:
    """Merge the landed feed into the ledger as one new version (both
    tables or neither).  Returns (root, version)."""
    return store_sync(spark, data_dir, Tables(spark, data_dir).expense_feed, out_dir, version)


def sync_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """The header table after the sync, read back from the new version."""
    root, version = run_sync(spark, data_dir, out_dir, version)
    return read_version(spark, root, version, "ledger_txns", schemas.LEDGER_TXNS)


def sync_ledger_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """The shares table after the sync, read back from the new version."""
    root, version = run_sync(spark, data_dir, out_dir, version)
    return read_version(spark, root, version, "ledger_shares", schemas.LEDGER_SHARES)


CHANGES = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("action", T.StringType()),
    ]
)


def sync_all_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str | None = None,
    ledger_ids: list[int] | None = None,
) -> DataFrame:
    """Bring all six stored tables up to date as one new version (all or none).

    Groups and friends are only ever added and keep their stored names.  With
    ``ledger_ids`` only those ledgers are synced.  Returns the log of the version:
    every group, friend and header that was added, changed or deleted.
    """
    t, chosen = Tables(spark, data_dir), Tables(spark, data_dir, ledger_ids)
    writer = VersionWriter(spark, ledger_root(spark, out_dir), version or new_version_id(), data_dir)
    before, txns = merge_feed(writer, chosen.expense_feed, ledger_ids)
    groups = writer.write("groups_added", taxonomy.new_groups(t.group_dim, chosen.group_feed), schemas.GROUPS_DIM)
    users = writer.write("users_added", taxonomy.new_users(t.user_dim, chosen.friend_feed), schemas.USERS_DIM)
    writer.append("group_dim", groups, schemas.GROUPS_DIM)
    writer.append("user_dim", users, schemas.USERS_DIM)
    writer.write("category_dim", taxonomy.sync_categories(t.category_dim, t.category_feed), schemas.CATEGORY_DIM)
    writer.write(
        "subcategory_dim", taxonomy.sync_subcategories(t.subcategory_dim, t.category_feed), schemas.SUBCATEGORY_DIM
    )
    log = (
        groups.select("ledger_id", F.lit("group_dim"), "group_id", F.lit("added"))
        .union(users.select("ledger_id", F.lit("user_dim"), "user_id", F.lit("added")))
        .union(
            plan.changed_transactions(before, txns).select(
                "ledger_id", F.lit("ledger_txns"), "transaction_id", "action"
            )
        )
    )
    changes = writer.write("sync_changes", log.toDF(*CHANGES.names), CHANGES)
    writer.commit()
    return changes


# DuckDB SQL stating what each job returns, used by the tests -----------------

_CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY ledger_id, id ORDER BY feed_pos DESC) AS rn,
           count(DISTINCT feed_pos) OVER (PARTITION BY ledger_id, id) AS n_versions
    FROM expense_feed f) WHERE rn = 1
),
live AS (SELECT * FROM cur WHERE deleted_at IS NULL),
synced AS (SELECT DISTINCT ledger_id FROM expense_feed),
feed_subs AS (
  SELECT feed_pos, pos, sub.id AS subcategory_id, sub.name AS name FROM (
    SELECT feed_pos, generate_subscripts(subcategories, 1) AS pos, unnest(subcategories) AS sub
    FROM category_feed)
),
lookup AS (
  SELECT name, subcategory_id FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY feed_pos DESC, pos DESC) AS rn
    FROM feed_subs WHERE name IS NOT NULL) WHERE rn = 1
),
live_headers AS (
  SELECT c.ledger_id, c.id AS transaction_id,
         CAST(try_strptime(substr(c.date, 1, 10), '%Y-%m-%d') AS DATE) AS txn_date,
         c.group_id, l.subcategory_id, c.description, c.currency_code AS currency,
         CASE WHEN c.repeat_interval IS NULL OR c.repeat_interval = '' THEN 'One-time'
              ELSE c.repeat_interval END AS repeat_interval,
         CAST(strptime(c.updated_at, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS updated_at
  FROM live c LEFT JOIN lookup l ON l.name = c.category.name
),
live_shares AS (
  SELECT ledger_id, transaction_id, CAST(pos - 1 AS BIGINT) AS item_id, u.id AS user_id,
         TRY_CAST(u.paid_share AS DECIMAL(18,4)) AS amount, CAST(NULL AS DECIMAL(18,2)) AS base_amount
  FROM (SELECT ledger_id, id AS transaction_id, generate_subscripts(users, 1) AS pos, unnest(users) AS u FROM live)
),
stale AS (
  SELECT t.ledger_id, t.transaction_id,
         CASE WHEN c.id IS NOT NULL THEN 'deleted' ELSE 'missing' END AS reason
  FROM ledger_txns t
  LEFT JOIN cur c ON c.ledger_id = t.ledger_id AND c.id = t.transaction_id
  WHERE t.transaction_id >= 0 AND t.ledger_id IN (SELECT ledger_id FROM synced)
    AND (c.id IS NULL OR c.deleted_at IS NOT NULL)
),
local_txns AS (
  SELECT t.* FROM ledger_txns t
  WHERE t.transaction_id < 0 AND t.ledger_id IN (SELECT ledger_id FROM synced)
    AND NOT EXISTS (SELECT 1 FROM live_headers h WHERE h.ledger_id = t.ledger_id AND h.transaction_id = t.transaction_id)
)"""

CURRENT_EXPENSES_SQL = "WITH " + _CURRENT + """
SELECT ledger_id, id, feed_pos, date, group_id, description, currency_code, repeat_interval,
       updated_at, deleted_at IS NOT NULL AS deleted, n_versions FROM cur"""

LIVE_EXPENSES_SQL = """
SELECT DISTINCT ledger_id, feed_pos, id, date, description, currency_code, repeat_interval, updated_at
FROM expense_feed WHERE deleted_at IS NULL"""

FEED_PAGE_SQL = """
SELECT ledger_id, feed_pos, id, CAST(rank AS INTEGER) AS rank, deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY feed_pos) AS rank FROM (
    SELECT DISTINCT ledger_id, feed_pos, id, deleted_at IS NOT NULL AS deleted FROM expense_feed))
WHERE rank <= 50"""

RESOLVE_SUBCATEGORY_SQL = "WITH " + _CURRENT + """
SELECT n.name, l.subcategory_id
FROM (SELECT DISTINCT category.name AS name FROM expense_feed WHERE category.name IS NOT NULL) n
LEFT JOIN lookup l ON l.name = n.name"""

NORMALIZE_EXPENSES_SQL = "WITH " + _CURRENT + " SELECT * FROM live_headers"

EXPLODE_SHARES_SQL = "WITH " + _CURRENT + " SELECT * FROM live_shares"

STALE_IDS_SQL = "WITH " + _CURRENT + " SELECT * FROM stale"

PROPAGATE_DELETES_SQL = "WITH " + _CURRENT + """
SELECT s.* FROM ledger_shares s
WHERE NOT EXISTS (SELECT 1 FROM stale x WHERE x.ledger_id = s.ledger_id AND x.transaction_id = s.transaction_id)"""

UPSERT_TRANSACTIONS_SQL = "WITH " + _CURRENT + """
SELECT t.* FROM ledger_txns t
WHERE NOT EXISTS (SELECT 1 FROM live_headers h WHERE h.ledger_id = t.ledger_id AND h.transaction_id = t.transaction_id)
UNION ALL SELECT * FROM live_headers"""

REPLACE_SHARES_SQL = "WITH " + _CURRENT + """
SELECT s.* FROM ledger_shares s
WHERE NOT EXISTS (SELECT 1 FROM live_headers h WHERE h.ledger_id = s.ledger_id AND h.transaction_id = s.transaction_id)
UNION ALL SELECT * FROM live_shares"""

SYNC_LEDGER_SQL = "WITH " + _CURRENT + """
SELECT t.* FROM ledger_txns t WHERE t.ledger_id NOT IN (SELECT ledger_id FROM synced)
UNION ALL SELECT * FROM local_txns
UNION ALL SELECT * FROM live_headers"""

SYNC_LEDGER_SHARES_SQL = "WITH " + _CURRENT + """
SELECT s.* FROM ledger_shares s WHERE s.ledger_id NOT IN (SELECT ledger_id FROM synced)
UNION ALL
SELECT s.* FROM ledger_shares s
WHERE EXISTS (SELECT 1 FROM local_txns l WHERE l.ledger_id = s.ledger_id AND l.transaction_id = s.transaction_id)
UNION ALL SELECT * FROM live_shares"""

SYNC_ALL_TABLES_SQL = SYNC_LEDGER_SQL.replace("\nSELECT t.* FROM ledger_txns t WHERE t.ledger_id NOT IN", """,
new_txns AS (SELECT t.* FROM ledger_txns t WHERE t.ledger_id NOT IN""") + """)
SELECT DISTINCT ledger_id, 'group_dim' AS table_name, id AS row_id, 'added' AS action
FROM group_feed f WHERE NOT EXISTS (FROM group_dim d WHERE d.ledger_id = f.ledger_id AND d.group_id = f.id)
UNION ALL
SELECT DISTINCT ledger_id, 'user_dim', id, 'added'
FROM friend_feed f WHERE NOT EXISTS (FROM user_dim d WHERE d.ledger_id = f.ledger_id AND d.user_id = f.id)
UNION ALL
SELECT coalesce(o.ledger_id, n.ledger_id), 'ledger_txns', coalesce(o.transaction_id, n.transaction_id),
       CASE WHEN o.ledger_id IS NULL THEN 'added' WHEN n.ledger_id IS NULL THEN 'deleted' ELSE 'changed' END
FROM ledger_txns o FULL JOIN new_txns n ON n.ledger_id = o.ledger_id AND n.transaction_id = o.transaction_id
WHERE o.ledger_id IS NULL OR n.ledger_id IS NULL OR o IS DISTINCT FROM n"""
