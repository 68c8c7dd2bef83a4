"""Currency normalisation: every share's EUR value at its transaction's date.

The rate for a (currency, date) is the latest usable quote on or before that
date, never a later one.  EUR amounts are rounded to cents; other amounts are
multiplied by the rate exactly and rounded half-even.  A share without header,
rate, amount or date keeps its stored base amount.

Rates are resolved once per distinct (currency, date) - a table bounded by the
calendar, not by the number of shares - and then joined to the headers, so the
only large shuffle is the one join of shares to headers on the transaction key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import cents
from tallyspark.operators.asof import latest_on_or_before
from tallyspark.operators.sizing import broadcast_if_small
from tallyspark.plans.ledger import K, ledger_lines
from tallyspark.schemas import BASE_CURRENCY, RATE


def usable_quotes(fx_feed: DataFrame) -> DataFrame:
    """One (currency, rate_date, rate) per landed response with a non-zero EUR rate.

    Repeated responses are verbatim copies, so one is kept per (currency, date).
    """
    rate = F.try_element_at(F.col("rates"), F.lit(BASE_CURRENCY))
    return (
        fx_feed.select("currency", "rate_date", rate.cast(RATE).alias("rate"))
        .where(F.col("rate").isNotNull() & (F.col("rate") != 0))
        .dropDuplicates(["currency", "rate_date"])
    )


def _needs_rate(df: DataFrame) -> DataFrame:
    return df.where((F.col("currency") != F.lit(BASE_CURRENCY)) & F.col("txn_date").isNotNull())


def required_rates(lines: DataFrame) -> DataFrame:
    """Distinct non-EUR (currency, txn_date) pairs of joined lines, with their line count."""
    return (
        _needs_rate(lines)
        .groupBy("currency", "txn_date")
        .agg(F.count(F.lit(1)).alias("n_shares"))
    )


def rates_as_of(required: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each required pair: quote_date and rate of the latest usable quote on
    or before the date, NULL when there is none."""
    resolved = latest_on_or_before(required, quotes)
    return resolved.select("currency", "txn_date", F.col("rate_date").alias("quote_date"), "rate")


def missing_rates(required: DataFrame, quotes: DataFrame) -> DataFrame:
    """Required pairs with no usable quote on or before their date: those before
    their currency's first quote."""
    first = quotes.groupBy("currency").agg(F.min("rate_date").alias("_first"))
    unquoted = F.col("_first").isNull() | (F.col("txn_date") < F.col("_first"))
    return required.join(first, "currency", "left").where(unquoted).select(required.columns)


def header_rates(txns: DataFrame, quotes: DataFrame) -> DataFrame:
    """Headers' keys with the rate that applies to them (NULL for EUR or unquoted).

    The resolved rates hold one row per distinct (currency, date), bounded by
    the calendar; they are broadcast after a size check, so the headers are not
    shuffled to meet them."""
    pairs = _needs_rate(txns).select("currency", "txn_date").distinct()
    resolved = broadcast_if_small(rates_as_of(pairs, quotes).select("currency", "txn_date", "rate"))
    return txns.select(*K, "currency", "txn_date").join(
        resolved, ["currency", "txn_date"], "left"
    )


def base_value(amount="amount", currency="currency", rate="rate"):
    """EUR value of an amount: rounded as is for EUR, else amount x rate rounded."""
    a, c, r = F.col(amount), F.col(currency), F.col(rate)
    return F.when(c == F.lit(BASE_CURRENCY), cents(a)).otherwise(cents(a * r))


def convert_to_base(txns: DataFrame, shares: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each share with a header, with ``new_base`` (NULL when it cannot be priced)."""
    rated = header_rates(txns, quotes)
    lines = shares.join(rated, K, "inner")
    new_base = F.when(F.col("txn_date").isNotNull(), base_value())
    return lines.select(*K, "item_id", "currency", new_base.alias("new_base"))


def normalize_currency(txns: DataFrame, shares: DataFrame, quotes: DataFrame) -> DataFrame:
    """The shares table with base amounts set; unpriceable shares keep theirs."""
    rated = header_rates(txns, quotes)
    lines = shares.join(rated, K, "left")
    new_base = F.when(F.col("txn_date").isNotNull(), base_value())
    return lines.select(
        *[F.col(c) for c in shares.columns if c != "base_amount"],
        F.coalesce(new_base, F.col("base_amount")).alias("base_amount"),
    ).select(*shares.columns)


def ledgers_to_price(txns: DataFrame, shares: DataFrame, before: DataFrame, quotes: DataFrame) -> DataFrame:
    """Ledgers with shares whose EUR value may differ since they were priced with the quotes ``before``.

    The rate of a currency and date holds from one quote to the next, so it is resolved with both
    sets of quotes for every date in use, a table bounded by the calendar.  Headers whose rate
    differs are affected, and so are shares without a value that can have one now.
    """
    pairs = _needs_rate(txns).select("currency", "txn_date").distinct()
    old = rates_as_of(pairs, before).select("currency", "txn_date", F.col("rate").alias("_old"))
    moved = rates_as_of(pairs, quotes).join(old, ["currency", "txn_date"]).where(~F.col("rate").eqNullSafe(F.col("_old")))
    repriced = txns.join(broadcast_if_small(moved.select("currency", "txn_date")), ["currency", "txn_date"], "left_semi")
    empty = shares.where("base_amount is null and amount is not null").select(*K, "amount").join(header_rates(txns, quotes), K)
    priceable = empty.where(F.col("txn_date").isNotNull() & base_value().isNotNull())
    return repriced.select("ledger_id").union(priceable.select("ledger_id")).distinct()


UNPRICED_REASONS = ("no header", "no amount", "no date", "no quote")


def unpriced_shares(txns: DataFrame, shares: DataFrame, quotes: DataFrame) -> DataFrame:
    """Shares that cannot be priced, counted per ledger, currency and first reason.

    Reasons, checked in this order: the share has no header, no amount, its
    header has no date, or its currency (not EUR) has no usable quote on or
    before the date.  ``n_keeping_base`` counts those that keep a base amount
    stored earlier.  Currency is NULL for shares without a header.
    """
    rated = header_rates(txns, quotes).withColumn("_has_header", F.lit(True))
    lines = shares.join(rated, K, "left")
    no_header, no_amount, no_date, no_quote = UNPRICED_REASONS
    reason = (
        F.when(F.col("_has_header").isNull(), F.lit(no_header))
        .when(F.col("amount").isNull(), F.lit(no_amount))
        .when(F.col("txn_date").isNull(), F.lit(no_date))
        .when((F.col("currency") != F.lit(BASE_CURRENCY)) & F.col("rate").isNull(), F.lit(no_quote))
    )
    return (
        lines.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("ledger_id", "currency", "reason")
        .agg(
            F.count(F.lit(1)).alias("n_shares"),
            F.count("base_amount").alias("n_keeping_base"),
        )
    )


__all__ = [
    "unpriced_shares",
    "usable_quotes",
    "required_rates",
    "rates_as_of",
    "missing_rates",
    "convert_to_base",
    "normalize_currency",
    "ledger_lines",
]
