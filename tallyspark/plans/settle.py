"""Who should pay whom in a group, so that everyone has borne an equal part of every expense."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.plans.ledger import K
from tallyspark.schemas import BASE_MONEY

MEMBER = ["ledger_id", "group_id", "user_id"]


def group_positions(txns: DataFrame, shares: DataFrame) -> DataFrame:
    """Cents that each member of a group has paid beyond their part; negative if they owe.

    Everyone with a share takes part in the expense and bears an equal part in whole cents; the
    lowest user ids bear what is left over, one cent each.  An expense with a share
    that has no EUR value is left out whole.
    """
    headers = txns.where(F.col("group_id").isNotNull()).select(*K, "group_id")
    paid = (
        shares.join(headers, K)
        .groupBy(*K, "group_id", "user_id")
        .agg(F.sum("base_amount").alias("paid"), F.count_if(F.col("base_amount").isNull()).alias("unpriced"))
        .withColumn("paid", (F.coalesce("paid", F.lit(0)) * 100).cast("bigint"))
    )
    expense = Window.partitionBy(*K)
    total, people = F.sum("paid").over(expense), F.count("*").over(expense)
    # Numbered first: the totals then need no other order.
    parts = (
        paid.withColumn("place", F.row_number().over(expense.orderBy("user_id")))
        .select("*", total.alias("total"), people.alias("people"), F.sum("unpriced").over(expense).alias("all_unpriced"))
        .where("all_unpriced = 0")
    )
    left_over = F.pmod("total", "people")
    own = ((F.col("total") - left_over) / F.col("people")).cast("bigint") + (F.col("place") <= left_over).cast("bigint")
    return parts.groupBy(*MEMBER).agg(F.sum(F.col("paid") - own).alias("position"))


def settling_payments(positions: DataFrame) -> DataFrame:
    """Payments that bring every position of a group to 0, at most one fewer than it has members.

    Debts are laid end to end by user id, and claims beside them.  Between two successive ends
    there is one debtor and one creditor, so one pass over the sorted ends finds all payments.
    """
    group = ["ledger_id", "group_id"]
    owes = F.col("position") < 0
    so_far = Window.partitionBy(*group, "owes").orderBy("user_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        positions.where("position <> 0")
        .withColumn("owes", owes)
        .withColumn("end", F.sum(F.abs("position")).over(so_far))
        .groupBy(*group, "end")
        .agg(F.max(F.when(F.col("owes"), F.col("user_id"))).alias("debtor"), F.max(F.when(~F.col("owes"), F.col("user_id"))).alias("creditor"))
    )
    order = Window.partitionBy(*group).orderBy("end")
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    return ends.select(
        *group,
        F.first("debtor", ignorenulls=True).over(onwards).alias("from_user"),
        F.first("creditor", ignorenulls=True).over(onwards).alias("to_user"),
        ((F.col("end") - F.coalesce(F.lag("end").over(order), F.lit(0))) / 100).cast(BASE_MONEY).alias("amount"),
    )
