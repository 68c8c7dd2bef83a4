"""Recurring entries expanded into dated occurrences, without loops.

Each entry has an anchor date and an interval.  Occurrence k (k >= 0) of an
entry is computed in closed form, and only the k that can fall inside the
horizon ``[start, end]`` (both inclusive) are generated, so an entry anchored
years before the horizon costs no more than one anchored inside it.

* weekly / fortnightly: ``anchor + 7k`` / ``anchor + 14k`` days;
* monthly: the anchor's day in the k-th month after the anchor's month until
  the first month (k >= 1) that lacks that day; from then on the 28th for good;
* yearly: the anchor's month and day in each later year; a 29 February anchor
  is read as 28 February in every year, its own included.

An anchor after the horizon gives nothing.  A series never ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_index

STEP_DAYS = {"weekly": 7, "fortnightly": 14}
RECURRING = ("weekly", "fortnightly", "monthly", "yearly")
"""Lower-cased interval names that repeat; anything else happens once."""

MAX_MONTHS_TO_SHORT_MONTH = 24
"""Months searched for the first month shorter than the anchor day (at most 23 are needed)."""


def horizon_end(as_of: dt.date, years: int) -> dt.date:
    """Same month and day ``years`` later; 28 February when 29 February is missing."""
    try:
        return as_of.replace(year=as_of.year + years)
    except ValueError:
        return as_of.replace(year=as_of.year + years, day=28)


def check_years(years, cap: int = 5) -> int:
    """A positive integer number of years, capped at ``cap``; anything else fails."""
    if isinstance(years, bool) or not isinstance(years, int) or years <= 0:
        raise ValueError(f"years must be a positive integer, got {years!r}")
    return min(years, cap)


def _day(d) -> Column:
    return F.lit(d).cast("date")


def _short_month_from(anchor: Column) -> Column:
    """First month k >= 1 after the anchor's month with fewer days than the
    anchor's day of month; NULL when there is none (days up to 28)."""
    first = F.trunc(anchor, "month")
    day = F.dayofmonth(anchor)
    return F.array_min(
        F.filter(
            F.sequence(F.lit(1), F.lit(MAX_MONTHS_TO_SHORT_MONTH)),
            lambda j: F.dayofmonth(F.last_day(F.add_months(first, j))) < day,
        )
    )


def expand(entries: DataFrame, start, end) -> DataFrame:
    """All occurrences inside ``[start, end]`` of entries with a recurring ``interval``.

    One pass for every interval: per entry, the first and last k that can fall
    inside the horizon are computed, ``sequence(k0, k1)`` is exploded and each
    k is turned into its date; rows outside the horizon are then dropped.
    Entries whose k range is empty (anchored after the horizon) generate nothing.
    """
    a, interval = F.col("anchor"), F.col("interval")
    s, e = _day(start), _day(end)
    step = F.when(interval == "weekly", F.lit(STEP_DAYS["weekly"])).when(
        interval == "fortnightly", F.lit(STEP_DAYS["fortnightly"])
    )
    monthly, yearly = interval == "monthly", interval == "yearly"
    k0 = (
        F.when(step.isNotNull(), F.greatest(F.lit(0), F.ceil(F.datediff(s, a) / step).cast("int")))
        .when(monthly, F.greatest(F.lit(0), month_index(s) - month_index(a)))
        .when(yearly, F.greatest(F.lit(0), F.year(s) - F.year(a)))
    )
    k1 = (
        F.when(step.isNotNull(), F.floor(F.datediff(e, a) / step).cast("int"))
        .when(monthly, month_index(e) - month_index(a))
        .when(yearly & (a <= e), F.year(e) - F.year(a))
    )
    keep = entries.columns
    planned = entries.select(
        *keep,
        k0.alias("_k0"),
        k1.alias("_k1"),
        step.alias("_step"),
        F.when(monthly, _short_month_from(a)).alias("_short"),
    ).where(F.col("_k1") >= F.col("_k0"))
    k = F.col("_k")
    exploded = planned.select(*keep, "_step", "_short", F.explode(F.sequence("_k0", "_k1")).alias("_k"))
    day = F.dayofmonth(a)
    month_day = F.when(F.col("_short").isNotNull() & (k >= F.col("_short")), F.lit(28)).otherwise(day)
    year_day = F.when((F.month(a) == 2) & (day == 29), F.lit(28)).otherwise(day)
    date = (
        F.when(F.col("_step").isNotNull(), F.date_add(a, k * F.col("_step")))
        .when(monthly, F.date_add(F.add_months(F.trunc(a, "month"), k), month_day - 1))
        .when(yearly, F.make_date(F.year(a) + k, F.month(a), year_day))
    )
    return exploded.select(*keep, date.alias("date")).where(F.col("date").between(s, e))


def _only(name):
    def expander(entries: DataFrame, start, end) -> DataFrame:
        return expand(entries.where(F.col("interval") == name), start, end)

    expander.__name__ = f"expand_{name}"
    expander.__doc__ = f"Occurrences of {name} entries inside the horizon."
    return expander


expand_weekly = _only("weekly")
expand_fortnightly = _only("fortnightly")
expand_monthly = _only("monthly")
expand_yearly = _only("yearly")

EXPANDERS = {
    "weekly": expand_weekly,
    "fortnightly": expand_fortnightly,
    "monthly": expand_monthly,
    "yearly": expand_yearly,
}


def calendar_spine(ledgers: DataFrame, start, end) -> DataFrame:
    """One row per ledger of ``ledgers`` and day of ``[start, end]``."""
    return ledgers.select(
        "ledger_id", F.explode(F.sequence(_day(start), _day(end))).alias("date")
    )
