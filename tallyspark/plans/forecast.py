"""Daily balance forecast from recurring entries.

An entry is a stored header with its first share (lowest item_id, whoever
paid) whose lower-cased interval repeats; its amount is that share's EUR base
amount.  Entries are labelled by the forecast rule (the label depends only
on the entry, so ignored entries are dropped before they multiply), expanded
into occurrences inside the horizon, summed per ledger and day, put on each
ledger's full daily calendar, and accumulated into a running balance that
starts from the ledger's real balance on the first day (whose own flows are
not applied).

The horizon is at most five years, so a ledger's calendar has at most 1,828
rows: the running-balance window per ledger is bounded whatever the data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.classify import EXPENSE, INCOME, forecast_flow
from tallyspark.functions.dates import day_label, month_key
from tallyspark.operators import recurrence
from tallyspark.operators.recurrence import RECURRING, calendar_spine, check_years, horizon_end
from tallyspark.plans.ledger import K, first_share, with_known_subcategory
from tallyspark.plans.report import monthly_cells, monthly_pivot, report_lines
from tallyspark.schemas import BASE_MONEY

MAX_YEARS = 5


def forecast_horizon(fact_balances: DataFrame, as_of: dt.date, years: int) -> DataFrame:
    """Each ledger's window ``[as_of, same day years later]`` and opening balance."""
    n = check_years(years, MAX_YEARS)
    end = horizon_end(as_of, n)
    return fact_balances.select(
        "ledger_id",
        F.lit(as_of).cast("date").alias("start_date"),
        F.lit(end).cast("date").alias("end_date"),
        F.col("fact_balance").cast(BASE_MONEY).alias("opening_balance"),
    )


def recurring_entries(txns: DataFrame, shares: DataFrame) -> DataFrame:
    """Recurring headers with anchor, lower-cased interval, subcategory and the
    first share's base amount; one-time and unknown intervals give nothing."""
    first = first_share(shares.select(*K, "item_id", "base_amount")).select(*K, F.col("base_amount").alias("amount"))
    interval = F.lower(F.col("repeat_interval"))
    headers = txns.where(F.col("txn_date").isNotNull() & interval.isin(*RECURRING)).select(
        *K,
        F.col("txn_date").alias("anchor"),
        interval.alias("interval"),
        "subcategory_id",
    )
    return headers.join(first, K, "inner").select(
        *K, "anchor", "interval", "subcategory_id", F.col("amount").cast(BASE_MONEY)
    )


def occurrences(entries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Dated occurrences of all recurring entries inside ``[start, end]``."""
    return recurrence.expand(entries, start, end)


def label_entries(entries: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Entries with their ``flow`` under the forecast rule; ignored entries dropped.

    The label depends only on the entry, so it is decided before expansion and
    the taxonomy join runs once per entry, not once per occurrence."""
    labelled = with_known_subcategory(entries, subcategories).withColumn("flow", forecast_flow())
    return labelled.where(F.col("flow").isNotNull()).drop("known_subcategory")


def daily_flows(labelled_occ: DataFrame) -> DataFrame:
    """Incomes, expenses and unpriced occurrences per ledger and day, from
    occurrences of labelled entries."""
    value = F.coalesce(F.col("amount"), F.lit(0))
    return labelled_occ.groupBy("ledger_id", "date").agg(
        F.sum(F.when(F.col("flow") == INCOME, value).otherwise(0)).cast(BASE_MONEY).alias("incomes"),
        F.sum(F.when(F.col("flow") == EXPENSE, value).otherwise(0)).cast(BASE_MONEY).alias("expenses"),
        F.sum(F.when(F.col("amount").isNull(), 1).otherwise(0)).cast("bigint").alias("n_unpriced"),
    )


def fill_calendar(horizon: DataFrame, flows: DataFrame) -> DataFrame:
    """Flows on each ledger's full calendar; empty days are 0 and flows of
    ledgers outside ``horizon`` are dropped.  Keeps ``opening_balance``."""
    spine = horizon.select(
        "ledger_id",
        "opening_balance",
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
    )
    joined = spine.join(flows, ["ledger_id", "date"], "left")
    return joined.select(
        "ledger_id",
        "date",
        F.coalesce("incomes", F.lit(0)).cast(BASE_MONEY).alias("incomes"),
        F.coalesce("expenses", F.lit(0)).cast(BASE_MONEY).alias("expenses"),
        F.coalesce("n_unpriced", F.lit(0)).cast("bigint").alias("n_unpriced"),
        "opening_balance",
    )


def running_balance(calendar: DataFrame, start: dt.date) -> DataFrame:
    """Balance = opening balance on the first day, plus incomes - expenses of each later day."""
    w = Window.partitionBy("ledger_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    net = F.when(F.col("date") > F.lit(start).cast("date"), F.col("incomes") - F.col("expenses"))
    return calendar.select(
        "ledger_id",
        "date",
        "incomes",
        "expenses",
        "n_unpriced",
        (F.col("opening_balance") + F.coalesce(F.sum(F.coalesce(net, F.lit(0))).over(w), F.lit(0)))
        .cast(BASE_MONEY)
        .alias("balance"),
    )


def forecast(
    txns: DataFrame,
    shares: DataFrame,
    subcategories: DataFrame,
    fact_balances: DataFrame,
    as_of: dt.date,
    years: int,
) -> DataFrame:
    """The daily forecast: one row per fact_balances ledger and day of the horizon."""
    horizon = forecast_horizon(fact_balances, as_of, years)
    end = horizon_end(as_of, check_years(years, MAX_YEARS))
    entries = label_entries(recurring_entries(txns, shares), subcategories)
    flows = daily_flows(occurrences(entries, as_of, end))
    return running_balance(fill_calendar(horizon, flows), as_of)


def unpriced_entries(entries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Labelled entries without an EUR amount that occur inside the horizon:
    how often, first and last date.  These are the occurrences counted in a
    day's ``n_unpriced`` and left out of its sums."""
    occ = occurrences(entries.where(F.col("amount").isNull()), start, end)
    return occ.groupBy(*K, "interval", "subcategory_id", "flow").agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def forecast_checkpoints(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """First day, every 1st of a month and last day, as a union that keeps both
    rows when the first or last day is a 1st.

    The days are picked first, so that only they are labelled."""
    d = F.col("date")
    picked = daily.where(d.isin(start, end) | (F.dayofmonth(d) == 1))
    kind = F.explode(
        F.array_compact(
            F.array(
                F.when(F.col("date") == F.lit(start).cast("date"), F.lit("start")),
                F.when(F.dayofmonth("date") == 1, F.lit("month")),
                F.when(F.col("date") == F.lit(end).cast("date"), F.lit("end")),
            )
        )
    )
    return picked.select("ledger_id", kind.alias("kind"), "date", "balance").select(
        "ledger_id",
        "kind",
        "date",
        day_label("date").alias("label"),
        F.bround("balance", 2).cast(BASE_MONEY).alias("balance"),
    )


def forecast_anniversaries(daily: DataFrame, start: dt.date) -> DataFrame:
    """The start day and each later same month and day (28 Feb for a 29 Feb start)."""
    day = 28 if (start.month, start.day) == (2, 29) else start.day
    d = F.col("date")
    is_anniversary = (d == F.lit(start).cast("date")) | (
        (d > F.lit(start).cast("date")) & (F.month(d) == start.month) & (F.dayofmonth(d) == day)
    )
    return daily.where(is_anniversary).select("ledger_id", "date", "balance")


def forecast_shortfalls(daily: DataFrame) -> DataFrame:
    """Per ledger, the first day with a balance below zero (NULL if none) and the
    earliest day of the lowest balance."""
    lowest = F.min(F.struct("balance", "date"))
    return daily.groupBy("ledger_id").agg(
        F.min(F.when(F.col("balance") < 0, F.col("date"))).alias("first_negative"),
        lowest["date"].alias("lowest_date"),
        lowest["balance"].alias("lowest_balance"),
    )


def forecast_vs_actual(txns: DataFrame, shares: DataFrame, subcategories: DataFrame, as_of: dt.date) -> DataFrame:
    """The year after ``as_of``, month by month: what the recurring entries dated up to
    ``as_of`` forecast, and what the ledger then recorded under the report rule.

    Every ledger with a header has a row for each month.  Forecast, records and empty
    months are stacked and summed, so only monthly sums are shuffled for it."""
    start, end = as_of + dt.timedelta(days=1), horizon_end(as_of, 1)
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    entries = recurring_entries(txns.where(F.col("txn_date") < first), shares)
    occ = occurrences(label_entries(entries, subcategories), start, end)
    flows = daily_flows(occ.withColumn("date", F.trunc("date", "month")))
    recorded = txns.where(F.col("txn_date").between(first, last))
    actual = monthly_pivot(monthly_cells(report_lines(recorded, shares, subcategories)))
    months = F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")))
    calendar = txns.select("ledger_id").distinct().select("ledger_id", months.alias("date"))

    zero = F.lit(0).cast(BASE_MONEY)
    columns = ["forecast_income", "forecast_expenses", "income", "expenses"]
    stacked = (
        calendar.select("ledger_id", month_key("date"), zero, zero, zero, zero)
        .union(flows.select("ledger_id", month_key("date"), "incomes", "expenses", zero, zero))
        .union(actual.select("ledger_id", "month", zero, zero, "income", "expense"))
        .toDF("ledger_id", "month", *columns)
    )
    error = F.col("forecast_income") - F.col("forecast_expenses") - F.col("income") + F.col("expenses")
    return (
        stacked.groupBy("ledger_id", "month")
        .agg(*[F.sum(c).cast(BASE_MONEY).alias(c) for c in columns])
        .withColumn("balance_error", error.cast(BASE_MONEY))
    )


__all__ = [
    "forecast_horizon",
    "recurring_entries",
    "occurrences",
    "label_entries",
    "daily_flows",
    "fill_calendar",
    "running_balance",
    "forecast",
    "unpriced_entries",
    "forecast_checkpoints",
    "forecast_anniversaries",
    "forecast_shortfalls",
    "forecast_vs_actual",
    "calendar_spine",
]
