"""Joins, filters and checks over the stored ledger (headers and shares).

``K`` = (ledger_id, transaction_id) keys a transaction; a header has many
shares, one per participant, each holding what that user paid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.classify import forecast_flow, reconcile_flow, report_flow
from tallyspark.operators.latest import first_by
from tallyspark.operators.sizing import broadcast_if_small
from tallyspark.schemas import BASE_MONEY

K = ["ledger_id", "transaction_id"]

LINE_HEADER_COLUMNS = ["txn_date", "currency", "subcategory_id", "description", "repeat_interval"]


def ledger_lines(txns: DataFrame, shares: DataFrame) -> DataFrame:
    """Shares inner-joined to their headers: the share columns plus the header's
    date, currency, subcategory, description and interval."""
    return shares.join(txns.select(*K, *LINE_HEADER_COLUMNS), K, "inner")


def first_share(shares: DataFrame) -> DataFrame:
    """The share with the lowest item_id of each transaction, whoever paid."""
    return first_by(shares, K, "item_id").select(*shares.columns)


def paid_shares(shares: DataFrame) -> DataFrame:
    """Shares with a positive original amount (drops non-payers and refunds)."""
    return shares.where(F.col("amount") > 0)


def orphan_shares(txns: DataFrame, shares: DataFrame) -> DataFrame:
    """Shares whose header is missing."""
    return shares.join(txns.select(*K), K, "left_anti")


def headers_without_shares(txns: DataFrame, shares: DataFrame) -> DataFrame:
    """Headers that have no shares."""
    return txns.join(shares.select(*K), K, "left_anti")


def classify_reconcile(txns: DataFrame) -> DataFrame:
    """Every header labelled Income, Expense or NULL by the reconciliation rule."""
    return txns.select(*K, reconcile_flow().alias("flow_type"))


def classify_report(txns: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Headers with a known subcategory, labelled by the report rule."""
    known = broadcast_if_small(subcategories.select("subcategory_id"))
    return txns.join(known, "subcategory_id", "left_semi").select(
        *K, report_flow().alias("flow_type")
    )


def with_known_subcategory(df: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Add boolean ``known_subcategory``: the id exists in the subcategory table."""
    known = broadcast_if_small(
        subcategories.select("subcategory_id", F.lit(True).alias("known_subcategory"))
    )
    return df.join(known, "subcategory_id", "left").withColumn(
        "known_subcategory", F.coalesce(F.col("known_subcategory"), F.lit(False))
    )


def classify_forecast(txns: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Every header labelled Income, Expense or NULL by the forecast rule."""
    labelled = with_known_subcategory(txns, subcategories)
    return labelled.select(
        *K, forecast_flow(interval="repeat_interval").alias("flow_type")
    )


def group_costs(txns: DataFrame, shares: DataFrame, groups: DataFrame, users: DataFrame) -> DataFrame:
    """EUR paid by every participant of each group, with stored names where there are any.

    ``n_unpriced`` counts the shares without an EUR value that are not zero.  Names are
    joined after the sums, so they meet one row per group and participant."""
    headers = txns.where(F.col("group_id").isNotNull()).select(*K, "group_id")
    unpriced = F.col("base_amount").isNull() & ~F.col("amount").eqNullSafe(F.lit(0))
    costs = (
        shares.select(*K, "user_id", "amount", "base_amount")
        .join(headers, K)
        .groupBy("ledger_id", "group_id", "user_id")
        .agg(
            F.coalesce(F.sum("base_amount"), F.lit(0)).cast(BASE_MONEY).alias("paid"),
            F.count_if(unpriced).alias("n_unpriced"),
        )
    )
    return (
        costs.join(groups.select("ledger_id", "group_id", "group_name"), ["ledger_id", "group_id"], "left")
        .join(users.select("ledger_id", "user_id", F.col("name").alias("user_name")), ["ledger_id", "user_id"], "left")
        .select("ledger_id", "group_id", "user_id", "group_name", "user_name", "paid", "n_unpriced")
    )
