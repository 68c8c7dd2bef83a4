"""Dimensions from the landed feeds, and the reserved taxonomy.

Dimension inserts follow "first write wins": a key already stored keeps its
stored value, so a later rename in the feed never applies.  Within a feed the
record with the lowest feed position wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators.latest import first_by, latest_by

# Reserved subcategories posted locally (adjustments and typed income).
RESERVED_SUBCATEGORIES = [
    (99, "Unrecorded Expense"),
    (101, "Salary"),
    (102, "Business"),
    (103, "Gifts"),
    (104, "Grants"),
    (105, "Other"),
    (106, "Unrecorded Income"),
]
# Reserved top-level category of typed income.
RESERVED_CATEGORIES = [(100, "Income")]


def missing_rows(dim: DataFrame, incoming: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key ``dim`` lacks."""
    keys = [key] if isinstance(key, str) else list(key)
    return incoming.select(*dim.columns).join(dim.select(*keys), keys, "left_anti")


def insert_missing(dim: DataFrame, incoming: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key ``dim`` lacks, appended to ``dim`` unchanged."""
    return dim.unionByName(missing_rows(dim, incoming, key))


def groups_dim(group_feed: DataFrame) -> DataFrame:
    """Groups per ledger, named by their first record in the feed."""
    first = first_by(group_feed, ["ledger_id", "id"], "feed_pos")
    return first.select("ledger_id", F.col("id").alias("group_id"), F.col("name").alias("group_name"))


def users_dim(friend_feed: DataFrame) -> DataFrame:
    """Friends with display name 'first last' (first alone when last is NULL)."""
    first = first_by(friend_feed.drop("balances"), ["ledger_id", "id"], "feed_pos")
    return first.select(
        "ledger_id",
        F.col("id").alias("user_id"),
        F.concat_ws(" ", "first_name", "last_name").alias("name"),
    )


def categories_from_feed(category_feed: DataFrame) -> DataFrame:
    """Top-level categories, named by their first record in the feed."""
    first = first_by(category_feed.drop("subcategories"), ["id"], "feed_pos")
    return first.select(F.col("id").alias("category_id"), F.col("name").alias("category"))


def _feed_subcategories(category_feed: DataFrame) -> DataFrame:
    """One row per listed subcategory with its feed order (category position, list position)."""
    return category_feed.select(
        "feed_pos", F.posexplode("subcategories").alias("list_pos", "sub")
    ).select(
        "feed_pos",
        "list_pos",
        F.col("sub.id").alias("subcategory_id"),
        F.col("sub.name").alias("subcategory"),
    )


def subcategories_from_feed(category_feed: DataFrame) -> DataFrame:
    """One row per subcategory id, named as at its first occurrence in feed order."""
    first = first_by(_feed_subcategories(category_feed), ["subcategory_id"], ["feed_pos", "list_pos"])
    return first.select("subcategory_id", "subcategory")


def subcategory_lookup(category_feed: DataFrame) -> DataFrame:
    """Name -> id; for a repeated name the last in feed order wins."""
    subs = _feed_subcategories(category_feed).where(F.col("subcategory").isNotNull())
    last = latest_by(subs.withColumnRenamed("subcategory", "name"), ["name"], ["feed_pos", "list_pos"])
    return last.select("name", "subcategory_id")


def _literal(like: DataFrame, rows, schema) -> DataFrame:
    return like.sparkSession.createDataFrame(rows, schema)


def seed_subcategories(subcategories: DataFrame, ids=None) -> DataFrame:
    """Reserved subcategories (all, or those in ``ids``) added where the id is
    absent; stored names stay."""
    rows = [r for r in RESERVED_SUBCATEGORIES if ids is None or r[0] in ids]
    reserved = _literal(subcategories, rows, schemas.SUBCATEGORY_DIM)
    return insert_missing(subcategories, reserved, "subcategory_id")


def seed_categories(categories: DataFrame) -> DataFrame:
    """The reserved Income category added where its id is absent."""
    reserved = _literal(categories, RESERVED_CATEGORIES, schemas.CATEGORY_DIM)
    return insert_missing(categories, reserved, "category_id")


def sync_subcategories(subcategories: DataFrame, category_feed: DataFrame) -> DataFrame:
    """Service subcategories the stored table lacks, added; stored names never replaced."""
    return insert_missing(subcategories, subcategories_from_feed(category_feed), "subcategory_id")


def new_groups(groups: DataFrame, group_feed: DataFrame) -> DataFrame:
    """Landed groups that the stored table lacks, under their first name."""
    return missing_rows(groups, groups_dim(group_feed), ["ledger_id", "group_id"])


def new_users(users: DataFrame, friend_feed: DataFrame) -> DataFrame:
    """Landed friends that the stored table lacks, under their first name."""
    return missing_rows(users, users_dim(friend_feed), ["ledger_id", "user_id"])


def sync_categories(categories: DataFrame, category_feed: DataFrame) -> DataFrame:
    """Service categories and the reserved Income category added where absent; stored names stay."""
    return seed_categories(insert_missing(categories, categories_from_feed(category_feed), "category_id"))
