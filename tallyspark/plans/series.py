"""Payments that recur though nobody marked them as recurring.

Payments of a ledger are alike when currency, amount and description agree.  Alike payments are
first reduced to one row per date, so a window over them never exceeds the calendar, however
often a ledger pays the same.  Successive gaps that fit one interval form a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.schemas import MONEY

GAPS = {"weekly": (6, 8), "fortnightly": (13, 15), "monthly": (26, 35), "yearly": (360, 370)}
"""Days between two payments of a series, from and to, for each interval."""
LEAST_PAYMENTS = 3
SAID = "_said"
"""A payment's description as it is compared."""
ALIKE = ["ledger_id", "currency", "amount", SAID]


def by_likeness(payments: DataFrame, parts: int) -> DataFrame:
    """``payments`` with alike ones in one of ``parts`` partitions, so that series are found without a shuffle.

    It pays off before rows that give many payments each are expanded."""
    return payments.withColumn(SAID, F.lower(F.trim("description"))).repartition(parts, *ALIKE)


def next_due(last: Column, interval: Column) -> Column:
    """One interval after ``last``; the 28th if that month lacks the day."""
    days = F.when(interval == "weekly", F.lit(7)).when(interval == "fortnightly", F.lit(14))
    later = F.add_months(last, F.when(interval == "yearly", F.lit(12)).otherwise(F.lit(1)))
    short = F.dayofmonth(later) < F.dayofmonth(last)
    later = F.when(short, F.date_add(F.trunc(later, "month"), 27)).otherwise(later)
    return F.when(days.isNotNull(), F.date_add(last, days)).otherwise(later)


def recurring_series(payments: DataFrame, least: int = LEAST_PAYMENTS) -> DataFrame:
    """Series of at least ``least`` alike payments at regular gaps, each as long as possible.

    ``payments`` has ledger_id, transaction_id, txn_date, description, currency and amount.
    Descriptions are compared without case and outer spaces, and missing ones are equal.
    Payments from ``by_likeness`` are not shuffled.  Payments without a date are left out.  One series may begin with the payment that ends another.
    """
    first = F.min(F.struct("transaction_id", "description"))
    if SAID not in payments.columns:
        payments = payments.withColumn(SAID, F.lower(F.trim("description")))
    days = (
        payments.where(F.col("txn_date").isNotNull())
        .groupBy(*ALIKE, "txn_date")
        .agg(first.alias("_payment"))
    )
    order = Window.partitionBy(*ALIKE).orderBy("txn_date")
    gap = F.datediff("txn_date", "_from")
    interval = F.lit(None).cast("string")
    for name, (least_days, most_days) in GAPS.items():
        interval = F.when(gap.between(least_days, most_days), F.lit(name)).otherwise(interval)
    steps = (
        days.withColumn("_from", F.lag("txn_date").over(order))
        .withColumn("_begin", F.lag("_payment").over(order))
        .withColumn("interval", interval)
        .withColumn("_new", (~F.col("interval").eqNullSafe(F.lag("interval").over(order))).cast("int"))
        .withColumn("_run", F.sum("_new").over(order))
        .where(F.col("interval").isNotNull())
    )
    return (
        steps.groupBy(*ALIKE, "_run", "interval")
        .agg(
            F.min("_from").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            (F.count("*") + 1).alias("n_payments"),
            F.min_by("_begin", "_from").alias("_first"),
        )
        .where(F.col("n_payments") >= least)
        .select(
            "ledger_id",
            "_first.transaction_id",
            "_first.description",
            "currency",
            F.col("amount").cast(MONEY).alias("amount"),
            "interval",
            "first_date",
            "last_date",
            "n_payments",
            next_due(F.col("last_date"), F.col("interval")).alias("next_date"),
        )
    )
