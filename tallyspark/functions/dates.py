"""Date parsing and formatting at the edges; everything inside is DateType."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text) -> Column:
    """Calendar date as written in an ISO 8601 text: its first ten characters.

    Cutting the text keeps the written date; converting through a timestamp
    could move it across midnight in another time zone.  NULL when absent or
    not a real date.
    """
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def iso_timestamp(text) -> Column:
    """Timestamp as written, without time-zone conversion (zone suffix ignored)."""
    return _col(text).try_cast("timestamp_ntz")


def day_month_year(text) -> Column:
    """``D.M.YYYY`` text (one- or two-digit day and month) to a date, else NULL."""
    c = _col(text)
    return F.when(
        c.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"),
        F.try_to_date(c, "d.M.yyyy"),
    )


def month_key(date) -> Column:
    """``yyyy-MM`` key of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def month_label(month) -> Column:
    """English month name and year of a ``yyyy-MM`` key, e.g. ``March 2024``."""
    return F.date_format(F.to_date(F.concat(_col(month), F.lit("-01"))), "MMMM yyyy")


def day_label(date) -> Column:
    """``dd.MM.yyyy`` text of a date."""
    return F.date_format(_col(date), "dd.MM.yyyy")


def month_index(date) -> Column:
    """Months since year 0: consecutive months differ by one."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d) - 1
