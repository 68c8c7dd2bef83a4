"""Merging the landed expense feed into the stored ledger.

The feed delivers every version of an expense; an expense's *current record*
is its version with the highest feed position (a later delivery wins even when
its ``updated_at`` is older).  A ledger appearing in the feed is *synced*: its
stored feed transactions (id >= 0) without a live current record are deleted,
and every live current record replaces its stored header and all its shares.
Locally created transactions (id < 0) and other ledgers pass unchanged.

The current record is picked by a partial aggregation per (ledger, expense),
so a busy ledger is reduced map-side before the shuffle.  Everything else is
anti/semi joins on the transaction key and unions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions.dates import iso_date, iso_timestamp
from tallyspark.functions.money import parse_amount
from tallyspark.operators.latest import latest_by
from tallyspark.operators.sizing import broadcast_if_small
from tallyspark.plans.ledger import K
from tallyspark.plans.taxonomy import subcategory_lookup

ONE_TIME = "One-time"


def current_records(feed: DataFrame, count_versions: bool = False) -> DataFrame:
    """Each expense's latest delivered record, with ``deleted`` and, when asked,
    ``n_versions`` (distinct feed positions; verbatim copies share one).

    Versions are reduced to distinct positions before they are counted, so no
    task holds all positions of an expense."""
    extra = [F.count_distinct("feed_pos").alias("n_versions")] if count_versions else []
    current = latest_by(feed, ["ledger_id", "id"], "feed_pos", *extra)
    return current.withColumn("deleted", F.col("deleted_at").isNotNull())


def live(current: DataFrame) -> DataFrame:
    """Current records that are not deleted."""
    return current.where(~F.col("deleted"))


def synced_ledgers(current: DataFrame) -> DataFrame:
    """The ledgers that appear in the feed."""
    return current.select("ledger_id").distinct()


def live_expenses(feed: DataFrame) -> DataFrame:
    """Distinct delivered records that are not soft-deleted, each judged alone."""
    return (
        feed.where(F.col("deleted_at").isNull())
        .dropDuplicates(["ledger_id", "feed_pos"])
        .select("ledger_id", "feed_pos", "id", "date", "description", "currency_code",
                "repeat_interval", "updated_at")
    )


def first_records(feed: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """Full feed rows of records ``offset+1 .. offset+limit`` of each ledger in
    delivery order, verbatim copies counted once, with their ``rank``.

    Copies share a dense rank, so the rank filter comes first: Spark cuts each
    ledger to the page in every task before the shuffle, and copies are dropped
    from what is left."""
    ranked = feed.withColumn("rank", F.dense_rank().over(Window.partitionBy("ledger_id").orderBy("feed_pos")))
    page = ranked.where(F.col("rank") <= offset + limit).where(F.col("rank") > offset)
    return page.dropDuplicates(["ledger_id", "feed_pos"])


def feed_page(feed: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """Records ``offset+1 .. offset+limit`` of each ledger in delivery order,
    with their rank and deletion state (see :func:`first_records`)."""
    slim = feed.select("ledger_id", "feed_pos", "id", F.col("deleted_at").isNotNull().alias("deleted"))
    page = first_records(slim, limit, offset)
    return page.select("ledger_id", "feed_pos", "id", F.col("rank").cast("int").alias("rank"), "deleted")


def resolve_subcategory(feed: DataFrame, category_feed: DataFrame) -> DataFrame:
    """Each subcategory name used in the feed with its service id (NULL if unknown)."""
    names = feed.select(F.col("category.name").alias("name")).where(F.col("name").isNotNull()).distinct()
    return names.join(subcategory_lookup(category_feed), "name", "left")


def normalize_expenses(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Typed transaction headers from (live current) feed records."""
    named = records.withColumn("_name", F.col("category.name"))
    joined = named.join(broadcast_if_small(lookup.withColumnRenamed("name", "_name")), "_name", "left")
    interval = F.col("repeat_interval")
    return joined.select(
        "ledger_id",
        F.col("id").alias("transaction_id"),
        iso_date("date").alias("txn_date"),
        "group_id",
        "subcategory_id",
        "description",
        F.col("currency_code").alias("currency"),
        F.when(interval.isNull() | (interval == ""), F.lit(ONE_TIME)).otherwise(interval).alias("repeat_interval"),
        iso_timestamp("updated_at").alias("updated_at"),
    )


def explode_shares(records: DataFrame) -> DataFrame:
    """One share per participant, in list order; amount = what they paid."""
    exploded = records.select(
        "ledger_id", F.col("id").alias("transaction_id"), F.posexplode("users").alias("pos", "u")
    )
    return exploded.select(
        "ledger_id",
        "transaction_id",
        F.col("pos").cast("bigint").alias("item_id"),
        F.col("u.id").alias("user_id"),
        parse_amount("u.paid_share").alias("amount"),
        F.lit(None).cast(schemas.BASE_MONEY).alias("base_amount"),
    )


def _live_keys(current: DataFrame) -> DataFrame:
    return live(current).select("ledger_id", F.col("id").alias("transaction_id"))


def stale_ids(txns: DataFrame, current: DataFrame) -> DataFrame:
    """Stored feed transactions of synced ledgers without a live current record."""
    candidates = (
        txns.where(F.col("transaction_id") >= 0)
        .join(broadcast_if_small(synced_ledgers(current)), "ledger_id", "left_semi")
        .select(*K)
    )
    status = current.select("ledger_id", F.col("id").alias("transaction_id"), "deleted")
    joined = candidates.join(status, K, "left").where(F.col("deleted").isNull() | F.col("deleted"))
    return joined.select(
        *K, F.when(F.col("deleted"), F.lit("deleted")).otherwise(F.lit("missing")).alias("reason")
    )


def propagate_deletes(txns: DataFrame, shares: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and shares without the stale transactions."""
    stale = stale_ids(txns, current).select(*K)
    return txns.join(stale, K, "left_anti"), shares.join(stale, K, "left_anti")


def upsert_transactions(txns: DataFrame, current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stored headers replaced or added by live current records; nothing deleted."""
    headers = normalize_expenses(live(current), lookup)
    kept = txns.join(headers.select(*K), K, "left_anti")
    return kept.unionByName(headers)


def replace_shares(shares: DataFrame, current: DataFrame) -> DataFrame:
    """All shares of each live synced transaction replaced by its feed shares."""
    kept = shares.join(_live_keys(current), K, "left_anti")
    return kept.unionByName(explode_shares(live(current)))


def apply_current_records(
    txns: DataFrame,
    shares: DataFrame,
    current: DataFrame,
    lookup: DataFrame,
    ledgers: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """New (headers, shares) after merging the current records of the feed.

    ``ledgers`` (one ``ledger_id`` column) names the ledgers being synced;
    by default every ledger with a record in the feed.  A ledger named but
    absent from the feed loses all its stored feed transactions.  Locally
    created ones (id < 0) stay.
    """
    if ledgers is None:
        synced = broadcast_if_small(synced_ledgers(current))
    else:
        synced = broadcast_if_small(ledgers.select("ledger_id").distinct())
        current = current.join(synced, "ledger_id", "left_semi")
    records = live(current)
    headers = normalize_expenses(records, lookup)
    live_keys = headers.select(*K)
    other_txns = txns.join(synced, "ledger_id", "left_anti")
    local_txns = (
        txns.where(F.col("transaction_id") < 0)
        .join(synced, "ledger_id", "left_semi")
        .join(live_keys, K, "left_anti")
    )
    new_txns = other_txns.unionByName(local_txns).unionByName(headers)
    other_shares = shares.join(synced, "ledger_id", "left_anti")
    local_shares = shares.join(local_txns.select(*K), K, "left_semi")
    new_shares = other_shares.unionByName(local_shares).unionByName(explode_shares(records))
    return new_txns, new_shares


def changed_transactions(old: DataFrame, new: DataFrame) -> DataFrame:
    """(ledger_id, transaction_id, action) of headers that ``new`` added, changed or
    deleted; two NULLs count as equal."""
    rest = [c for c in old.columns if c not in K]
    before = old.select(*K, F.struct(*rest).alias("_old"))
    both = before.join(new.select(*K, F.struct(*rest).alias("_new")), K, "full")
    action = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("deleted"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("changed"))
    )
    return both.select(*K, action.alias("action")).where(F.col("action").isNotNull())


def sync_ledger(
    txns: DataFrame,
    shares: DataFrame,
    feed: DataFrame,
    category_feed: DataFrame,
    ledgers: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge the landed feed into every ledger it names (or into ``ledgers``).

    The whole feed is merged, and only feed transactions (id >= 0) can be deleted.
    """
    return apply_current_records(txns, shares, current_records(feed), subcategory_lookup(category_feed), ledgers)
