"""Exact decimal money arithmetic.

Amounts are decimals, never binary floats: rounding is half-even on the exact
value, and sums are cast back to 18 digits before they meet a rate so that the
product keeps its full scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schemas import BASE_MONEY, MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text) -> Column:
    """Decimal text to ``decimal(18,4)``; NULL when NULL or not a number."""
    return _col(text).try_cast(MONEY)


def cents(value) -> Column:
    """Round half-even to cents as ``decimal(18,2)``."""
    return F.bround(_col(value), 2).cast(BASE_MONEY)


def cents_of_text(text) -> Column:
    """A decimal number written as text (exponent allowed) half-even to cents, from all its digits.

    The digits are cut after the second place behind the point, and what is cut off decides
    the rounding, so no intermediate type rounds first.  NULL beyond ``decimal(18,2)``.
    """
    number = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
    part = lambda i: F.regexp_extract(_col(text), number, i)
    digits = F.concat(part(2), part(3))
    kept = F.length(part(2)) + F.coalesce(F.nullif(part(4), F.lit("")), F.lit("0")).try_cast("int") + 2
    whole = F.when(kept > F.length(digits), F.rpad(digits, F.least(kept, F.length(digits) + 40), F.lit("0"))).otherwise(
        F.substring(digits, F.lit(1), F.greatest(kept, F.lit(0)))
    )
    whole = F.concat(F.lit("0"), whole)
    rest = F.when(kept >= 0, F.substring(digits, kept + 1, F.length(digits))).otherwise(F.lit(""))
    up = rest.rlike("^([6-9]|5.*[1-9])") | (rest.rlike("^50*$") & whole.rlike("[13579]$"))
    rounded = whole.try_cast("decimal(38,0)") + up.cast("int")
    return F.when(kept.isNotNull(), F.concat(part(1), rounded.cast("string"), F.lit("e-2")).try_cast(BASE_MONEY))


def sum_cents(value) -> Column:
    """Sum of a money column, NULLs as 0, back in ``decimal(18,2)``; 0 when empty."""
    return F.coalesce(F.sum(F.coalesce(_col(value), F.lit(0))), F.lit(0)).cast(BASE_MONEY)


def euro_text(value) -> Column:
    """``12.34 EUR`` for a ``decimal(18,2)`` amount."""
    return F.concat(_col(value).cast(BASE_MONEY).cast("string"), F.lit(" EUR"))


def percent_tenths_text(part, total) -> Column:
    """``100 * part / total`` rounded half-up to one decimal, as ``5.6%``.

    Computed on integer cents so the rounding is exact; NULL when the total is 0.
    Sign and size are formatted apart: halves round away from zero, and -0.0% is 0.0%.
    """
    p = (_col(part) * 100).cast("bigint")
    t = (_col(total) * 100).cast("bigint")
    size, whole = F.abs(p), F.abs(t)
    tenths = F.when(t != 0, F.floor((size * 2000 + whole) / (whole * 2)).cast("bigint"))
    sign = F.when((tenths > 0) & ((p < 0) != (t < 0)), F.lit("-")).otherwise(F.lit(""))
    text = F.format_string("%s%d.%d%%", sign, F.floor(tenths / 10).cast("bigint"), tenths % 10)
    return F.when(tenths.isNotNull(), text)
