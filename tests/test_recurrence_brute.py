"""The closed-form recurrence expansion equals stepping one period at a time."""

import calendar
import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspark.operators import recurrence

INTERVALS = ["weekly", "fortnightly", "monthly", "yearly"]


def brute_force(anchor, interval, start, end):
    out = []
    if interval in ("weekly", "fortnightly"):
        step = 7 if interval == "weekly" else 14
        d = anchor
        while d <= end:
            if d >= start:
                out.append(d)
            d += dt.timedelta(days=step)
    elif interval == "monthly":
        year, month, stuck = anchor.year, anchor.month, False
        d = anchor
        while d <= end:
            if d >= start:
                out.append(d)
            month += 1
            if month == 13:
                year, month = year + 1, 1
            if calendar.monthrange(year, month)[1] < anchor.day:
                stuck = True
            d = dt.date(year, month, 28 if stuck else anchor.day)
    else:
        if anchor > end:
            return out
        day = 28 if (anchor.month, anchor.day) == (2, 29) else anchor.day
        year = anchor.year
        while dt.date(year, anchor.month, day) <= end:
            d = dt.date(year, anchor.month, day)
            if d >= start:
                out.append(d)
            year += 1
    return out


dates = st.dates(min_value=dt.date(2015, 1, 1), max_value=dt.date(2030, 12, 31))
month_ends = st.builds(
    lambda y, m, back: dt.date(y, m, calendar.monthrange(y, m)[1]) - dt.timedelta(days=back),
    st.integers(2015, 2030), st.integers(1, 12), st.integers(0, 3),
)


@settings(max_examples=10, deadline=None)
@given(
    entries=st.lists(st.tuples(st.one_of(dates, month_ends), st.sampled_from(INTERVALS)), min_size=1, max_size=60),
    start=dates,
    span=st.integers(0, 5 * 366),
)
def test_expansion_matches_brute_force(spark, entries, start, span):
    end = start + dt.timedelta(days=span)
    rows = [(1, i, a, iv, 1, Decimal("1.00")) for i, (a, iv) in enumerate(entries)]
    df = spark.createDataFrame(
        rows,
        "ledger_id bigint, transaction_id bigint, anchor date, interval string, subcategory_id int, amount decimal(18,2)",
    )
    got = {}
    for r in recurrence.expand(df, start, end).collect():
        got.setdefault(r.transaction_id, []).append(r.date)
    for i, (a, iv) in enumerate(entries):
        assert sorted(got.get(i, [])) == brute_force(a, iv, start, end), (a, iv, start, end)
