"""Monthly income and spending reports.

Report lines are paid shares (amount > 0) joined to their header and to the
subcategory table; a line's value is its EUR base amount (NULL as 0), its
month the header date's ``yyyy-MM`` and its type the report rule.  Every
summary is computed from one aggregate, ``monthly_cells`` - one row per
(ledger, month, type, subcategory name) - which is far smaller than the lines
and is partially aggregated before its shuffle.  Windows only ever span a
ledger's months or a month's subcategories, both small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.classify import EXPENSE, INCOME, report_flow
from tallyspark.functions.dates import month_key, month_label
from tallyspark.functions.money import euro_text, percent_tenths_text
from tallyspark.operators.numbering import number_rows
from tallyspark.operators.sizing import broadcast_if_small
from tallyspark.plans.ledger import K, paid_shares
from tallyspark.schemas import BASE_MONEY

FOLD_THRESHOLD = "0.02"
"""Slices below this fraction of their month fold into 'Others'."""
OTHERS = "Others"


def report_lines(txns: DataFrame, shares: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Paid shares with header, subcategory name, month, flow type and EUR value (NULL as 0)."""
    headers = txns.select(*K, "txn_date", "subcategory_id")
    lines = (
        paid_shares(shares)
        .select(*K, "item_id", "base_amount")
        .join(headers, K, "inner")
        .join(broadcast_if_small(subcategories.select("subcategory_id", "subcategory")), "subcategory_id", "inner")
    )
    return lines.select(
        *K,
        "item_id",
        "txn_date",
        month_key("txn_date").alias("month"),
        "subcategory",
        report_flow().alias("flow_type"),
        F.coalesce(F.col("base_amount"), F.lit(0)).cast(BASE_MONEY).alias("amount"),
    )


def _sum_money(c="amount"):
    return F.sum(c).cast(BASE_MONEY)


def monthly_cells(lines: DataFrame) -> DataFrame:
    """Sum of value per (ledger, month, flow type, subcategory name)."""
    return lines.groupBy("ledger_id", "month", "flow_type", "subcategory").agg(
        _sum_money().alias("amount")
    )


def monthly_pivot(cells: DataFrame) -> DataFrame:
    """Income and expense per ledger and month with lines; 0 where a type is absent."""
    pivoted = (
        cells.groupBy("ledger_id", "month")
        .pivot("flow_type", [INCOME, EXPENSE])
        .agg(F.sum("amount"))
    )
    return pivoted.select(
        "ledger_id",
        "month",
        F.coalesce(F.col(INCOME), F.lit(0)).cast(BASE_MONEY).alias("income"),
        F.coalesce(F.col(EXPENSE), F.lit(0)).cast(BASE_MONEY).alias("expense"),
    )


def last_n_months(cells: DataFrame, n: int = 3) -> DataFrame:
    """Each ledger's n latest months that have lines; rank 1 is the latest."""
    months = cells.select("ledger_id", "month").distinct()
    w = Window.partitionBy("ledger_id").orderBy(F.col("month").desc())
    return (
        months.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("ledger_id", "month", F.col("rank").cast("int").alias("rank"))
    )


def monthly_report(cells: DataFrame, n: int = 3) -> DataFrame:
    """Income against expenses for each ledger's n latest active months, labelled."""
    latest = F.row_number().over(Window.partitionBy("ledger_id").orderBy(F.col("month").desc()))
    return monthly_pivot(cells).withColumn("_rank", latest).where(F.col("_rank") <= n).select(
        "ledger_id",
        "month",
        month_label("month").alias("label"),
        "income",
        F.col("expense").alias("expenses"),
    )


def totals_by_type(cells: DataFrame) -> DataFrame:
    """Value per ledger and flow type over all months."""
    return cells.groupBy("ledger_id", "flow_type").agg(_sum_money().alias("amount"))


def totals_last_n_months(cells: DataFrame, n: int = 3) -> DataFrame:
    """Value per ledger and flow type over its n latest active months."""
    monthly = cells.groupBy("ledger_id", "month", "flow_type").agg(_sum_money().alias("amount"))
    latest = F.dense_rank().over(Window.partitionBy("ledger_id").orderBy(F.col("month").desc()))
    return totals_by_type(monthly.withColumn("_rank", latest).where(F.col("_rank") <= n))


def spend_by_subcategory(cells: DataFrame) -> DataFrame:
    """Expense value per ledger, month and subcategory name (equal names merge)."""
    return (
        cells.where(F.col("flow_type") == EXPENSE)
        .groupBy("ledger_id", "month", "subcategory")
        .agg(_sum_money().alias("amount"))
    )


def _month_total():
    return F.sum("amount").over(Window.partitionBy("ledger_id", "month"))


def _pct(amount, total):
    """100 x amount / total as a double; NULL when the total is 0."""
    return F.try_divide((amount * 100).cast("double"), F.nullif(total, F.lit(0)).cast("double"))


def subcategory_share(spend: DataFrame) -> DataFrame:
    """Each subcategory's percentage of its ledger's month; NULL for a zero month."""
    return spend.withColumn("_total", _month_total()).select(
        "ledger_id", "month", "subcategory", "amount",
        _pct(F.col("amount"), F.col("_total")).alias("pct"),
    )


def _rank():
    w = Window.partitionBy("ledger_id", "month").orderBy(
        F.col("amount").desc(), F.col("subcategory").asc()
    )
    return F.row_number().over(w).cast("int")


def rank_subcategories(spend: DataFrame) -> DataFrame:
    """Subcategories ranked by amount within each ledger's month; ties by name."""
    return spend.withColumn("rank", _rank())


def fold_small_slices(spend: DataFrame, threshold: str = FOLD_THRESHOLD) -> DataFrame:
    """Slices of at least ``threshold`` of their month keep their name; smaller
    ones, and any real 'Others', add into one 'Others' slice."""
    total = F.col("_total")
    labelled = spend.withColumn("_total", _month_total()).withColumn(
        "label",
        F.when(F.col("amount") >= F.lit(threshold).cast("decimal(9,8)") * total, F.col("subcategory"))
        .otherwise(F.lit(OTHERS)),
    )
    folded = labelled.groupBy("ledger_id", "month", "label").agg(
        _sum_money().alias("amount"), F.first("_total").alias("_total")
    )
    return folded.select(
        "ledger_id", "month", "label", "amount", _pct(F.col("amount"), total).alias("pct")
    )


def statement(lines: DataFrame) -> DataFrame:
    """Each ledger's lines newest first, numbered 1, 2, ... by date descending (undated
    lines last), then transaction and item id."""
    order = [F.col("txn_date").desc_nulls_last(), F.col("transaction_id").asc(), F.col("item_id").asc()]
    numbered = number_rows(lines, ["ledger_id"], order, "line_no")
    return numbered.select(
        "ledger_id", "line_no", "transaction_id", "item_id", "txn_date",
        "subcategory", "flow_type", "amount",
    )


def subcategory_report_rows(cells: DataFrame, n: int = 3) -> DataFrame:
    """The printed subcategory table for each of a ledger's n latest months."""
    months = last_n_months(cells, n).select("ledger_id", "month")
    spend = spend_by_subcategory(cells).join(months, ["ledger_id", "month"], "left_semi")
    ranked = spend.withColumn("_total", _month_total()).withColumn("rank", _rank())
    return ranked.select(
        "ledger_id",
        "month",
        month_label("month").alias("label"),
        "subcategory",
        euro_text(F.col("amount")).alias("amount_text"),
        percent_tenths_text(F.col("amount"), F.col("_total")).alias("share_text"),
        "rank",
    )


def report_tables(cells: DataFrame, lines: DataFrame, n: int = 3) -> dict[str, DataFrame]:
    """Every table of the monthly report, by name."""
    spend = spend_by_subcategory(cells)
    return {
        "monthly_report": monthly_report(cells, n),
        "monthly_pivot": monthly_pivot(cells),
        "totals_by_type": totals_by_type(cells),
        "spend_by_subcategory": spend,
        "subcategory_share": subcategory_share(spend),
        "rank_subcategories": rank_subcategories(spend),
        "fold_small_slices": fold_small_slices(spend),
        "statement": statement(lines),
    }
