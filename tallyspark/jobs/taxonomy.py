"""Dimension jobs: groups, friends, the service taxonomy and the reserved ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas
from tallyspark.plans import taxonomy as plan
from tallyspark.session import ledger_root, new_version_id
from tallyspark.sources.store import VersionWriter
from tallyspark.sources.tables import Tables


def groups_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger's groups from the landed feed; the first record of a group wins."""
    return plan.groups_dim(Tables(spark, data_dir).group_feed)


def users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger's friends with display names; the first record of a friend wins."""
    return plan.users_dim(Tables(spark, data_dir).friend_feed)


def ingest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level service categories from the landed taxonomy."""
    return plan.categories_from_feed(Tables(spark, data_dir).category_feed)


def ingest_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per service subcategory id, named as first listed."""
    return plan.subcategories_from_feed(Tables(spark, data_dir).category_feed)


def _merge(spark, data_dir, out_dir, version) -> VersionWriter:
    """A new version that stores only the merged tables and names the rest."""
    return VersionWriter(spark, ledger_root(spark, out_dir), version or new_version_id(), data_dir, copy=False)


def seed_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Reserved subcategories and the Income category added to the stored tables where
    absent; both stored as a new version.  Returns the subcategory table."""
    t, writer = Tables(spark, data_dir), _merge(spark, data_dir, out_dir, version)
    stored = writer.write("subcategory_dim", plan.seed_subcategories(t.subcategory_dim), schemas.SUBCATEGORY_DIM)
    writer.write("category_dim", plan.seed_categories(t.category_dim), schemas.CATEGORY_DIM)
    writer.commit()
    return stored


def sync_subcategories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Service subcategories missing from the stored table added; stored as a new version."""
    t, writer = Tables(spark, data_dir), _merge(spark, data_dir, out_dir, version)
    merged = plan.sync_subcategories(t.subcategory_dim, t.category_feed)
    stored = writer.write("subcategory_dim", merged, schemas.SUBCATEGORY_DIM)
    writer.commit()
    return stored


def sync_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Service categories and the reserved Income category added where absent; stored as a new version."""
    t, writer = Tables(spark, data_dir), _merge(spark, data_dir, out_dir, version)
    stored = writer.write("category_dim", plan.sync_categories(t.category_dim, t.category_feed), schemas.CATEGORY_DIM)
    writer.commit()
    return stored


def merge_groups_dim(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Landed groups added to the stored group table, whose names stay; stored as a new version."""
    t, writer = Tables(spark, data_dir), _merge(spark, data_dir, out_dir, version)
    stored = writer.append("group_dim", plan.new_groups(t.group_dim, t.group_feed), schemas.GROUPS_DIM)
    writer.commit()
    return stored


def merge_users_dim(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Landed friends added to the stored friend table, whose names stay; stored as a new version."""
    t, writer = Tables(spark, data_dir), _merge(spark, data_dir, out_dir, version)
    stored = writer.append("user_dim", plan.new_users(t.user_dim, t.friend_feed), schemas.USERS_DIM)
    writer.commit()
    return stored


# DuckDB SQL stating what each job returns, used by the tests -----------------

GROUPS_DIM_SQL = """
SELECT ledger_id, id AS group_id, name AS group_name FROM (
  SELECT *, row_number() OVER (PARTITION BY ledger_id, id ORDER BY feed_pos) AS rn FROM group_feed
) WHERE rn = 1"""

USERS_DIM_SQL = """
SELECT ledger_id, id AS user_id,
       CASE WHEN last_name IS NULL THEN first_name ELSE first_name || ' ' || last_name END AS name
FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id, id ORDER BY feed_pos) AS rn FROM friend_feed)
WHERE rn = 1"""

INGEST_CATEGORIES_SQL = """
SELECT id AS category_id, name AS category FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_pos) AS rn FROM category_feed
) WHERE rn = 1"""

_FEED_SUBS = """
feed_subs AS (
  SELECT feed_pos, pos, sub.id AS subcategory_id, sub.name AS subcategory FROM (
    SELECT feed_pos, generate_subscripts(subcategories, 1) AS pos, unnest(subcategories) AS sub
    FROM category_feed)
),
first_subs AS (
  SELECT subcategory_id, subcategory FROM (
    SELECT *, row_number() OVER (PARTITION BY subcategory_id ORDER BY feed_pos, pos) AS rn FROM feed_subs
  ) WHERE rn = 1
)"""

INGEST_SUBCATEGORIES_SQL = "WITH " + _FEED_SUBS + " SELECT * FROM first_subs"

SYNC_SUBCATEGORIES_SQL = "WITH " + _FEED_SUBS + """
SELECT subcategory_id, subcategory FROM subcategory_dim
UNION ALL
SELECT subcategory_id, subcategory FROM first_subs
WHERE subcategory_id NOT IN (SELECT subcategory_id FROM subcategory_dim)"""

SEED_TAXONOMY_SQL = """
WITH reserved(subcategory_id, subcategory) AS (VALUES
  (99, 'Unrecorded Expense'), (101, 'Salary'), (102, 'Business'), (103, 'Gifts'),
  (104, 'Grants'), (105, 'Other'), (106, 'Unrecorded Income'))
SELECT subcategory_id, subcategory FROM subcategory_dim
UNION ALL
SELECT CAST(subcategory_id AS INTEGER), subcategory FROM reserved
WHERE subcategory_id NOT IN (SELECT subcategory_id FROM subcategory_dim)"""

SYNC_CATEGORIES_SQL = """
WITH service AS (SELECT id, arg_min(name, feed_pos) AS name FROM category_feed GROUP BY id)
SELECT category_id, category FROM category_dim
UNION ALL SELECT id, name FROM service WHERE id NOT IN (SELECT category_id FROM category_dim)
UNION ALL
SELECT 100, 'Income' WHERE 100 NOT IN (SELECT category_id FROM category_dim UNION ALL SELECT id FROM service)"""

MERGE_GROUPS_DIM_SQL = "WITH landed AS (" + GROUPS_DIM_SQL + """)
SELECT ledger_id, group_id, group_name FROM group_dim
UNION ALL SELECT * FROM landed ANTI JOIN group_dim USING (ledger_id, group_id)"""

MERGE_USERS_DIM_SQL = "WITH landed AS (" + USERS_DIM_SQL + """)
SELECT ledger_id, user_id, name FROM user_dim
UNION ALL SELECT * FROM landed ANTI JOIN user_dim USING (ledger_id, user_id)"""
