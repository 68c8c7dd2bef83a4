"""Monthly report sums kept up to date from the transactions that changed.

A cell is a ledger, month, flow type and subcategory name with the sum and number of its report
lines.  Instead of summing a new ledger state again, the lines that changed transactions had
before are subtracted from the stored cells and those that they have now are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.plans.ledger import K
from tallyspark.plans.report import report_lines
from tallyspark.schemas import BASE_MONEY

CELL = ["ledger_id", "month", "flow_type", "subcategory"]


def summed_cells(lines: DataFrame) -> DataFrame:
    """Sum and number of the dated report lines of each cell."""
    return lines.where(F.col("month").isNotNull()).groupBy(*CELL).agg(
        F.sum("amount").cast(BASE_MONEY).alias("amount"), F.count("*").alias("n_lines")
    )


def _told_apart(table: DataFrame) -> list[Column]:
    """Columns of a row, each with whether it is null, since a hash passes over nulls."""
    return [c for name in table.columns for c in (F.col(name), F.col(name).isNull().alias(f"{name}_null"))]


def changed_keys(*tables: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Transactions of rows that only the old or the new state of a table has, or one has more often.

    Rows are compared by 88 bits of their hashes, summed per transaction, so no whole row is shuffled."""
    signed = None
    for at, (old, new) in enumerate(tables):
        for df, sign in ((old, -1), (new, 1)):
            bits = [(F.shiftright(F.xxhash64(F.lit(2 * at + i), F.struct(*_told_apart(old))), 20) * sign).alias(f"_{i}") for i in (0, 1)]
            rows = df.select(*K, *bits)
            signed = rows if signed is None else signed.union(rows)
    return signed.groupBy(*K).agg(F.sum("_0").alias("_0"), F.sum("_1").alias("_1")).where("_0 <> 0 OR _1 <> 0").select(*K)


def renamed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids of subcategories whose name changed, came or went."""
    names = old.withColumnRenamed("subcategory", "_old").join(new.withColumnRenamed("subcategory", "_new"), "subcategory_id", "full")
    return names.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("subcategory_id")


def updated_sums(sums: DataFrame, keys: DataFrame, old: tuple[DataFrame, ...], new: tuple[DataFrame, ...]) -> DataFrame:
    """Every cell before (``sums``) and after a change of the transactions ``keys``.

    ``old`` and ``new`` are the (headers, shares, subcategories) of both states; of headers and
    shares only the changed transactions are used.  Cells without lines count 0.
    """

    def cells(state: tuple[DataFrame, ...]) -> DataFrame:
        headers, shares, subcategories = state
        lines = report_lines(headers.join(keys, K, "left_semi"), shares.join(keys, K, "left_semi"), subcategories)
        return summed_cells(lines)

    row = lambda df, old_sign, sign: df.select(
        *CELL, *[(F.col(c) * s).alias(p + c) for p, s in (("old_", old_sign), ("", sign)) for c in ("amount", "n_lines")]
    )
    every = row(sums, 1, 1).union(row(cells(old), 0, -1)).union(row(cells(new), 0, 1))
    return (
        every.groupBy(*CELL)
        .agg(
            F.sum("old_amount").cast(BASE_MONEY).alias("old_amount"),
            F.sum("amount").cast(BASE_MONEY).alias("amount"),
            F.sum("old_n_lines").alias("old_lines"),
            F.sum("n_lines").alias("n_lines"),
        )
        .where("old_lines > 0 OR n_lines > 0")
    )
