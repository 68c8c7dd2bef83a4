"""Reconciliation: compare each ledger with its real balance and book the gap.

gap = recorded income - recorded expenses + net friend debt - real balance.
Income and expenses follow the reconciliation rule over every share and date;
net debt is what the owner owes friends, netted per currency first and valued
at the latest rate known on the reconciliation date.  A non-zero gap is booked
as a one-time EUR adjustment (99 'Unrecorded Expense' for a positive gap, 106
'Unrecorded Income' for a negative one), so reconciling again finds 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions.classify import EXPENSE, INCOME, reconcile_flow
from tallyspark.functions.money import cents, parse_amount
from tallyspark.operators.latest import latest_by
from tallyspark.operators.sizing import broadcast_if_small
from tallyspark.plans.income import local_id_base
from tallyspark.plans.ledger import K

NET_BASE = "decimal(38,12)"
ADJUSTMENTS = {1: (99, "Unrecorded Expense"), -1: (106, "Unrecorded Income")}


def friend_balances(friend_feed: DataFrame) -> DataFrame:
    """One signed row per balance entry of each friend's latest record."""
    latest = latest_by(friend_feed, ["ledger_id", "id"], "feed_pos")
    exploded = latest.select("ledger_id", F.col("id").alias("friend_id"), F.explode("balances").alias("b"))
    return exploded.select(
        "ledger_id",
        "friend_id",
        F.col("b.currency_code").alias("currency"),
        parse_amount("b.amount").alias("amount"),
    )


def debt_by_currency(balances: DataFrame) -> DataFrame:
    """owes = sum of |negative| amounts, owed = sum of the others, net = owes - owed."""
    a = F.col("amount")
    counted = balances.where(a.isNotNull())
    sums = counted.groupBy("ledger_id", "currency").agg(
        F.sum(F.when(a < 0, -a).otherwise(0)).cast(schemas.MONEY).alias("owes"),
        F.sum(F.when(a >= 0, a).otherwise(0)).cast(schemas.MONEY).alias("owed"),
    )
    return sums.withColumn("net", (F.col("owes") - F.col("owed")).cast(schemas.MONEY))


def latest_rates(quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Per currency, the usable quote with the latest date on or before ``as_of``."""
    known = quotes.where(F.col("rate_date") <= F.lit(as_of).cast("date"))
    return latest_by(known, ["currency"], "rate_date")


def value_at_latest_rate(debt: DataFrame, quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """net x rate exactly; EUR at 1, unquoted currencies at 0."""
    rates = broadcast_if_small(latest_rates(quotes, as_of).select("currency", F.col("rate").alias("_rate")))
    joined = debt.join(rates, "currency", "left")
    rate = F.when(F.col("currency") == F.lit(schemas.BASE_CURRENCY), F.lit(1).cast(schemas.RATE)).otherwise(
        F.col("_rate")
    )
    return joined.select(
        "ledger_id",
        "currency",
        "net",
        rate.cast(schemas.RATE).alias("rate"),
    ).withColumn("net_base", F.coalesce(F.col("net") * F.col("rate"), F.lit(0)).cast(NET_BASE))


def net_debt(friend_feed: DataFrame, quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Friend debt in EUR per ledger of the feed, rounded to cents at the end."""
    valued = value_at_latest_rate(debt_by_currency(friend_balances(friend_feed)), quotes, as_of)
    totals = valued.groupBy("ledger_id").agg(F.sum("net_base").alias("_sum"))
    ledgers = friend_feed.select("ledger_id").distinct()
    return ledgers.join(totals, "ledger_id", "left").select(
        "ledger_id", F.coalesce(cents("_sum"), F.lit(0).cast(schemas.BASE_MONEY)).alias("net_debt")
    )


def shares_of_type(txns: DataFrame, shares: DataFrame) -> DataFrame:
    """Shares of Income or Expense headers under the reconciliation rule, labelled."""
    headers = txns.select(*K, reconcile_flow().alias("flow_type")).where(F.col("flow_type").isNotNull())
    return shares.join(headers, K, "inner")


def income_expense_totals(txns: DataFrame, shares: DataFrame) -> DataFrame:
    """Per ledger of ``txns``: EUR income and expenses over all shares and dates.

    Shares are first summed per transaction (partial aggregation), so the join
    to the headers is one row per transaction."""
    per_txn = shares.groupBy(*K).agg(F.sum(F.coalesce("base_amount", F.lit(0))).alias("value"))
    headers = txns.select(*K, reconcile_flow().alias("flow_type"))
    joined = headers.join(per_txn, K, "left")
    v = F.coalesce(F.col("value"), F.lit(0))

    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("flow_type") == kind, v).otherwise(0)), F.lit(0)).cast(
            schemas.BASE_MONEY
        )

    return joined.groupBy("ledger_id").agg(total(INCOME).alias("income"), total(EXPENSE).alias("expenses"))


def reconcile_gaps(totals: DataFrame, debt: DataFrame, fact_balances: DataFrame) -> DataFrame:
    """One row per real balance: income, expenses, net debt, balance and gap."""
    zero = F.lit(0).cast(schemas.BASE_MONEY)
    joined = fact_balances.join(totals, "ledger_id", "left").join(debt, "ledger_id", "left")
    out = joined.select(
        "ledger_id",
        F.coalesce("income", zero).alias("income"),
        F.coalesce("expenses", zero).alias("expenses"),
        F.coalesce("net_debt", zero).alias("net_debt"),
        F.col("fact_balance").cast(schemas.BASE_MONEY).alias("fact_balance"),
    )
    gap = F.col("income") - F.col("expenses") + F.col("net_debt") - F.col("fact_balance")
    return out.withColumn("gap", gap.cast(schemas.BASE_MONEY))


def post_adjustment(gaps: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """One adjustment row (header and owner share) per ledger with a non-zero gap."""
    positive = F.col("gap") > 0
    exp_id, exp_name = ADJUSTMENTS[1]
    inc_id, inc_name = ADJUSTMENTS[-1]
    open_gaps = gaps.where(F.col("gap") != 0).join(local_id_base(txns), "ledger_id", "left")
    value = F.abs(F.col("gap"))
    return open_gaps.select(
        "ledger_id",
        (F.coalesce(F.col("id_base"), F.lit(0).cast("bigint")) - 1).alias("transaction_id"),
        F.lit(as_of).cast("date").alias("txn_date"),
        F.lit(None).cast("bigint").alias("group_id"),
        F.when(positive, F.lit(exp_id)).otherwise(F.lit(inc_id)).cast("int").alias("subcategory_id"),
        F.when(positive, F.lit(exp_name)).otherwise(F.lit(inc_name)).alias("description"),
        F.lit(schemas.BASE_CURRENCY).alias("currency"),
        F.lit("One-time").alias("repeat_interval"),
        F.lit(as_of.isoformat()).cast("timestamp_ntz").alias("updated_at"),
        F.col("ledger_id").alias("user_id"),
        value.cast(schemas.MONEY).alias("amount"),
        value.cast(schemas.BASE_MONEY).alias("base_amount"),
    )


def reconcile(
    txns: DataFrame,
    shares: DataFrame,
    friend_feed: DataFrame,
    quotes: DataFrame,
    fact_balances: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Gaps per real balance (see :func:`reconcile_gaps`)."""
    totals = income_expense_totals(txns, shares)
    return reconcile_gaps(totals, net_debt(friend_feed, quotes, as_of), fact_balances)
