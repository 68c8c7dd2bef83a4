"""Subcategories for expenses that have none, learned from how owners filed similar ones.

The report drops expenses without a known subcategory.  What an expense is like shows in its
clues: its description, the words of it, and how large it is.  For each clue it is counted how
often owners filed expenses with it under each subcategory, in the same ledger and in all
ledgers, and the likeliest subcategory is found by naive Bayes.  A ledger's own habits count
first; where it has few, those of all ledgers take over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.classify import INCOME
from tallyspark.operators.sizing import broadcast_if_small
from tallyspark.plans.ledger import K, paid_shares, with_known_subcategory
from tallyspark.schemas import BASE_MONEY

RESERVED_IDS = (99, 106)
"""Inclusive id band of income and adjustments, which no expense is filed under."""
COMMON_WEIGHT, OWN_WEIGHT = 2.0, 2.0
"""Filed expenses that a clue's overall frequency, and the habits of all ledgers, count for."""


def clues() -> Column:
    """Distinct clues of an expense: whole description and words without case, and its size in powers of two."""
    said = F.lower(F.trim("description"))
    words = F.regexp_extract_all(said, F.lit(r"([^\s\p{Punct}]+)"))
    size = F.when(F.col("amount") > 0, F.floor(F.log2(F.col("amount").cast("double"))).cast("string"))
    found = F.concat(
        F.array(F.concat(F.lit("description "), said), F.concat(F.lit("size "), size)),
        F.coalesce(F.transform(words, lambda w: F.concat(F.lit("word "), w)), F.array().cast("array<string>")),
    )
    return F.array_distinct(F.array_compact(found))


def suggest_subcategories(txns: DataFrame, shares: DataFrame, subcategories: DataFrame) -> DataFrame:
    """The likeliest subcategory of every paid expense whose subcategory is missing or unknown.

    ``amount`` is the EUR value that the report gains (unpriced shares as 0) and ``confidence``
    the probability among all subcategories that share a clue.  Ties go to the smaller id.
    Expenses without any clue that was seen before get no suggestion (nulls).  Typed
    income and adjustments (negative ids) and entries described as 'Income' are no expenses.
    """
    paid = paid_shares(shares).groupBy(*K).agg(F.coalesce(F.sum("base_amount"), F.lit(0)).cast(BASE_MONEY).alias("amount"))
    spent = (F.col("transaction_id") >= 0) & ~F.col("description").eqNullSafe(F.lit(INCOME))
    headers = txns.where(spent).select(*K, "txn_date", "description", "subcategory_id")
    expenses = with_known_subcategory(headers, subcategories).join(paid, K)
    filed = expenses.where(F.col("known_subcategory") & ~F.col("subcategory_id").between(*RESERVED_IDS))
    unfiled = expenses.where(~F.col("known_subcategory")).drop("subcategory_id")

    # One row per ledger and subcategory, then one per subcategory: the only window over all rows.
    habits = filed.groupBy("ledger_id", "subcategory_id").agg(F.count("*").alias("own_filed"))
    everyone = habits.groupBy("subcategory_id").agg(F.sum("own_filed").alias("filed"))
    everyone = everyone.withColumn("share", F.col("filed") / F.sum("filed").over(Window.partitionBy(F.lit(0))))

    own = (
        filed.select("ledger_id", "subcategory_id", F.explode(clues()).alias("clue"))
        .groupBy("ledger_id", "clue", "subcategory_id")
        .agg(F.count("*").alias("own_seen"))
    )
    # How much a clue speaks for a subcategory, against one that was never filed with it.
    usual = F.lit(COMMON_WEIGHT) * F.sum("seen").over(Window.partitionBy("clue")) * F.col("share") / F.col("filed")
    seen = (
        own.groupBy("clue", "subcategory_id")
        .agg(F.sum("own_seen").alias("seen"))
        .join(everyone, "subcategory_id")
        .withColumn("usual", usual)
        .select(
            "clue",
            "subcategory_id",
            F.log(1 + F.col("seen") / F.col("usual")).alias("common"),
            ((F.col("seen") + F.col("usual")) / (F.col("filed") + COMMON_WEIGHT)).alias("chance"),
        )
    )
    own_part = F.log(1 + F.coalesce("own_seen", F.lit(0)) / (OWN_WEIGHT * F.col("chance")))
    likeness = (
        unfiled.withColumn("clues", clues())
        .select(*K, F.size("clues").alias("n"), F.explode("clues").alias("clue"))
        .join(broadcast_if_small(seen), "clue")
        .join(own, ["ledger_id", "clue", "subcategory_id"], "left")
        .groupBy(*K, "subcategory_id", "n")
        .agg(F.sum(F.col("common") + own_part).alias("likeness"))
    )
    own_filed = F.coalesce("own_filed", F.lit(0))
    never = F.log(COMMON_WEIGHT / (F.col("filed") + COMMON_WEIGHT)) + F.log(OWN_WEIGHT / (own_filed + OWN_WEIGHT))
    score = F.col("likeness") + F.col("n") * never + F.log(own_filed + OWN_WEIGHT * F.col("share"))
    best = (
        likeness.join(everyone, "subcategory_id")
        .join(habits, ["ledger_id", "subcategory_id"], "left")
        .select(*K, F.struct(F.round(score, 9).alias("score"), (-F.col("subcategory_id")).alias("id")).alias("choice"))
        .groupBy(*K)
        .agg(F.max("choice").alias("best"), F.collect_list("choice.score").alias("scores"))
        .select(
            *K,
            (-F.col("best.id")).alias("subcategory_id"),
            (1 / F.aggregate("scores", F.lit(0.0), lambda sum_, s: sum_ + F.exp(s - F.col("best.score")))).alias("confidence"),
        )
    )
    names = broadcast_if_small(subcategories.select("subcategory_id", "subcategory"))
    return (
        unfiled.join(best, K, "left")
        .join(names, "subcategory_id", "left")
        .select(*K, "txn_date", "description", "amount", "subcategory_id", "subcategory", "confidence")
    )
