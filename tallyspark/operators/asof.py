"""As-of lookup: the latest quote on or before each requested date.

Spark has no as-of join.  The requested keys are distinct (currency, date)
pairs, so per currency there is at most one row per calendar day of keys plus
one per quote day: the work is bounded by the calendar, not by the number of
transactions.  Keys and quotes are unioned and a running ``last(ignorenulls)``
over each currency's timeline carries the latest quote forward; on a tie the
quote sorts before the key, so a quote dated on the key's day is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(
    keys: DataFrame,
    quotes: DataFrame,
    key_col: str = "currency",
    key_date: str = "txn_date",
    quote_date: str = "rate_date",
    value: str = "rate",
) -> DataFrame:
    """For each distinct (key_col, key_date) of ``keys``: quote_date and value of
    the latest quote of the same key_col dated on or before key_date, both NULL
    when there is none.  A later quote is never used.  ``quotes`` must hold one
    row per (key_col, quote_date)."""
    wanted = keys.select(key_col, key_date).distinct()
    timeline = wanted.select(
        F.col(key_col),
        F.col(key_date).alias("_day"),
        F.lit(1).alias("_is_key"),
        F.lit(None).cast("date").alias("_qdate"),
        F.lit(None).cast(quotes.schema[value].dataType).alias("_value"),
    ).unionByName(
        quotes.select(
            F.col(key_col),
            F.col(quote_date).alias("_day"),
            F.lit(0).alias("_is_key"),
            F.col(quote_date).alias("_qdate"),
            F.col(value).alias("_value"),
        )
    )
    w = (
        Window.partitionBy(key_col)
        .orderBy("_day", "_is_key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = timeline.select(
        key_col,
        "_day",
        "_is_key",
        F.last("_qdate", ignorenulls=True).over(w).alias(quote_date),
        F.last("_value", ignorenulls=True).over(w).alias(value),
    )
    return carried.where(F.col("_is_key") == 1).select(
        key_col, F.col("_day").alias(key_date), quote_date, value
    )
