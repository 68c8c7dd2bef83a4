"""Worked cases, each computed by hand from the documented rules.

All ledgers, names and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators import recurrence
from tallyspark.plans import currency, forecast, income, ledger, reconcile, report, sync
from tests.builders import D, shares, subcategories, txns


def _entries(spark, rows):
    return spark.createDataFrame(
        [(1, i, a, iv, 1, Decimal("1.00")) for i, (a, iv) in enumerate(rows)],
        "ledger_id bigint, transaction_id bigint, anchor date, interval string, subcategory_id int, amount decimal(18,2)",
    )


def _dates(df, tid):
    return [r.date for r in df.where(F.col("transaction_id") == tid).orderBy("date").collect()]


def test_monthly_sticks_at_28th(spark):
    e = _entries(spark, [(D(2024, 1, 31), "monthly"), (D(2024, 7, 31), "monthly"),
                         (D(2023, 12, 30), "monthly"), (D(2024, 1, 29), "monthly")])
    occ = recurrence.expand_monthly(e, D(2023, 1, 1), D(2025, 12, 31))
    assert _dates(occ, 0)[:4] == [D(2024, 1, 31), D(2024, 2, 28), D(2024, 3, 28), D(2024, 4, 28)]
    assert _dates(occ, 1)[:4] == [D(2024, 7, 31), D(2024, 8, 31), D(2024, 9, 28), D(2024, 10, 28)]
    assert _dates(occ, 2)[:4] == [D(2023, 12, 30), D(2024, 1, 30), D(2024, 2, 28), D(2024, 3, 28)]
    jan29 = _dates(occ, 3)
    assert D(2024, 2, 29) in jan29 and D(2025, 1, 29) in jan29
    assert [d.day for d in jan29 if d > D(2025, 1, 29)] == [28] * len([d for d in jan29 if d > D(2025, 1, 29)])


def test_yearly_leap_day_is_28_february(spark):
    e = _entries(spark, [(D(2024, 2, 29), "yearly"), (D(2030, 1, 1), "yearly")])
    occ = recurrence.expand_yearly(e, D(2024, 1, 1), D(2028, 12, 31))
    assert _dates(occ, 0) == [D(y, 2, 28) for y in range(2024, 2029)]
    assert _dates(occ, 1) == []


def test_weekly_skips_anchor_after_horizon(spark):
    e = _entries(spark, [(D(2024, 1, 1), "weekly"), (D(2026, 1, 1), "weekly")])
    occ = recurrence.expand_weekly(e, D(2024, 1, 10), D(2024, 2, 1))
    assert _dates(occ, 0) == [D(2024, 1, 15), D(2024, 1, 22), D(2024, 1, 29)]
    assert _dates(occ, 1) == []


def test_forecast_worked_example(spark):
    t = txns(spark, [
        (1, 1, D(2023, 12, 31), 101, "Pay", "EUR", "Monthly"),
        (1, 2, D(2024, 1, 15), 1, "Food", "EUR", "weekly"),
        (1, 3, D(2024, 1, 8), 1, "Bus", "EUR", "Fortnightly"),
        (1, 4, D(2020, 2, 29), None, "Gift", "EUR", "yearly"),
        (1, 5, D(2024, 6, 1), 1, "Trip", "EUR", "One-time"),
    ])
    s = shares(spark, [(1, 1, 0, 500, 500), (1, 2, 0, 10, 10), (1, 3, 0, 20, 20),
                       (1, 4, 0, 100, 100), (1, 5, 0, 999, 999)])
    subs = subcategories(spark, [(1, "Food"), (101, "Salary")])
    fb = spark.createDataFrame([(1, Decimal("1000.00"))], schemas.FACT_BALANCES)
    as_of = D(2024, 1, 15)
    daily = forecast.forecast(t, s, subs, fb, as_of, 1)
    rows = {r.date: r for r in daily.collect()}
    assert len(rows) == 367
    assert rows[D(2024, 2, 1)].balance == Decimal("1460.00")
    assert rows[D(2025, 1, 15)].balance == Decimal("6060.00")
    checkpoints = forecast.forecast_checkpoints(daily, as_of, D(2025, 1, 15))
    assert checkpoints.count() == 14


def test_horizon_checks_years(spark):
    fb = spark.createDataFrame([(1, Decimal("5.00"))], schemas.FACT_BALANCES)
    row = forecast.forecast_horizon(fb, D(2024, 2, 29), 9).first()
    assert (row.start_date, row.end_date) == (D(2024, 2, 29), D(2029, 2, 28))
    for bad in (0, -1, 2.5, "3", True):
        try:
            forecast.forecast_horizon(fb, D(2024, 1, 1), bad)
        except ValueError:
            continue
        raise AssertionError(f"years={bad!r} accepted")


def _fx(spark, rows):
    return spark.createDataFrame(
        [(c, d, None if r is None else {"EUR": Decimal(str(r))}) for c, d, r in rows], schemas.FX_FEED
    )


def test_currency_worked_example(spark):
    t = txns(spark, [
        (1, 1, D(2024, 3, 1), 5, "a", "EUR", "One-time"),
        (1, 2, D(2024, 3, 1), 5, "b", "USD", "One-time"),
        (1, 3, D(2024, 3, 2), 5, "c", "USD", "One-time"),
        (1, 4, D(2024, 2, 29), 5, "d", "USD", "One-time"),
        (1, 5, D(2024, 3, 1), 5, "e", "XXX", "One-time"),
    ])
    s = shares(spark, [(1, 1, 0, "12.34", None), (1, 2, 0, "10.05", None), (1, 3, 0, "10.15", None),
                       (1, 4, 0, "10.00", None), (1, 5, 0, "10.00", "7.00")])
    quotes = currency.usable_quotes(_fx(spark, [("USD", D(2024, 3, 1), "0.50"), ("USD", D(2024, 3, 4), None)]))
    out = {r.transaction_id: r.base_amount for r in currency.normalize_currency(t, s, quotes).collect()}
    assert out == {1: Decimal("12.34"), 2: Decimal("5.02"), 3: Decimal("5.08"), 4: None, 5: Decimal("7.00")}
    again = currency.normalize_currency(t, currency.normalize_currency(t, s, quotes), quotes)
    assert {r.transaction_id: r.base_amount for r in again.collect()} == out
    unpriced = {(r.currency, r.reason): (r.n_shares, r.n_keeping_base)
                for r in currency.unpriced_shares(t, s, quotes).collect()}
    assert unpriced == {("USD", "no quote"): (1, 0), ("XXX", "no quote"): (1, 1)}


def test_three_classification_rules(spark):
    cases = [  # subcategory, description, reconcile, report, forecast
        (5, "Lunch", "Expense", "Expense", "Expense"),
        (5, "Income", "Income", "Expense", "Expense"),
        (5, None, None, "Expense", "Expense"),
        (100, "Lunch", "Income", "Expense", "Income"),
        (101, None, "Income", "Income", "Income"),
        (150, "Lunch", "Expense", "Expense", "Income"),
        (250, "Lunch", "Expense", "Expense", None),
        (None, "Lunch", None, None, None),
    ]
    t = txns(spark, [(1, i, D(2024, 1, 1), s, d, "EUR", "One-time") for i, (s, d, *_) in enumerate(cases)])
    subs = subcategories(spark, [(5, "x"), (100, "x"), (101, "x"), (150, "x"), (250, "x")])
    rec = {r.transaction_id: r.flow_type for r in ledger.classify_reconcile(t).collect()}
    rep = {r.transaction_id: r.flow_type for r in ledger.classify_report(t, subs).collect()}
    fc = {r.transaction_id: r.flow_type for r in ledger.classify_forecast(t, subs).collect()}
    for i, (_, _, want_rec, want_rep, want_fc) in enumerate(cases):
        assert rec[i] == want_rec
        assert rep.get(i) == want_rep
        assert fc[i] == want_fc
    yearly = txns(spark, [(1, 1, D(2024, 1, 1), 250, "x", "EUR", "Yearly"), (1, 2, D(2024, 1, 1), None, "x", "EUR", "yearly")])
    assert {r.flow_type for r in ledger.classify_forecast(yearly, subs).collect()} == {"Income"}


def _friends(spark, ledger_ids):
    rows = []
    for lid in ledger_ids:
        rows += [
            (lid, 1, 7, "Ann", None, [("EUR", "-50"), ("USD", "-100")]),
            (lid, 2, 8, "Bob", "Lee", [("EUR", "20"), ("USD", "40")]),
            (lid, 3, 9, "Cy", "", [("XXX", "-500")]),
        ]
    return spark.createDataFrame(rows, schemas.FRIEND_FEED)


def test_reconciliation_worked_example(spark):
    ids = [1, 2, 3]
    t = txns(spark, [r for lid in ids for r in [
        (lid, 10, D(2024, 1, 1), 101, "Salary", "EUR", "Monthly"),
        (lid, 11, D(2024, 1, 2), 5, "Lunch", "EUR", "One-time"),
    ]])
    s = shares(spark, [r for lid in ids for r in [(lid, 10, 0, 3000, 3000), (lid, 11, 0, 1200, 1200)]])
    quotes = currency.usable_quotes(_fx(spark, [("USD", D(2024, 1, 2), "0.80"), ("USD", D(2024, 1, 3), "0.90")]))
    fb = spark.createDataFrame([(1, Decimal("1500")), (2, Decimal("2000")), (3, Decimal("1884"))], schemas.FACT_BALANCES)
    as_of = D(2024, 6, 30)
    gaps = reconcile.reconcile(t, s, _friends(spark, ids), quotes, fb, as_of)
    got = {r.ledger_id: (r.net_debt, r.gap) for r in gaps.collect()}
    assert got == {1: (Decimal("84.00"), Decimal("384.00")), 2: (Decimal("84.00"), Decimal("-116.00")),
                   3: (Decimal("84.00"), Decimal("0.00"))}
    booked = {r.ledger_id: r for r in reconcile.post_adjustment(gaps, t, as_of).collect()}
    assert set(booked) == {1, 2}
    assert (booked[1].subcategory_id, booked[1].amount) == (99, Decimal("384.0000"))
    assert (booked[2].subcategory_id, booked[2].base_amount) == (106, Decimal("116.00"))
    adj = reconcile.post_adjustment(gaps, t, as_of)
    t2 = t.unionByName(schemas.conform(adj, schemas.LEDGER_TXNS))
    s2 = s.unionByName(schemas.conform(adj.withColumn("item_id", F.lit(0).cast("bigint")), schemas.LEDGER_SHARES))
    again = reconcile.reconcile(t2, s2, _friends(spark, ids), quotes, fb, as_of)
    assert {r.gap for r in again.collect()} == {Decimal("0.00")}
    assert reconcile.post_adjustment(again, t2, as_of).count() == 0


def _lines(spark, rows):
    return spark.createDataFrame(
        [(1, i, 0, d, d.strftime("%Y-%m"), sub, flow, Decimal(str(a))) for i, (d, sub, flow, a) in enumerate(rows)],
        "ledger_id bigint, transaction_id bigint, item_id bigint, txn_date date, month string, "
        "subcategory string, flow_type string, amount decimal(18,2)",
    )


def test_report_last_months_and_fold(spark):
    lines = _lines(spark, [
        (D(2024, 1, 3), "Rent", "Expense", 1), (D(2024, 2, 3), "Pay", "Income", 2),
        (D(2024, 5, 3), "Rent", "Expense", 3), (D(2024, 9, 3), "Rent", "Expense", 900),
        (D(2024, 9, 4), "Food", "Expense", 65), (D(2024, 9, 5), "Bus", "Expense", 20),
        (D(2024, 9, 6), "Gum", "Expense", 10), (D(2024, 9, 7), "Tea", "Expense", 5),
    ])
    cells = report.monthly_cells(lines)
    assert sorted(r.month for r in report.last_n_months(cells).collect()) == ["2024-02", "2024-05", "2024-09"]
    totals = {r.flow_type: r.amount for r in report.totals_by_type(cells).collect()}
    assert totals == {"Income": Decimal("2.00"), "Expense": Decimal("1004.00")}
    folded = report.fold_small_slices(report.spend_by_subcategory(cells)).where("month = '2024-09'")
    got = {r.label: round(r.pct, 6) for r in folded.collect()}
    assert got == {"Rent": 90.0, "Food": 6.5, "Bus": 2.0, "Others": 1.5}
    text = report.subcategory_report_rows(cells).where("month = '2024-09'")
    shown = {r.subcategory: (r.amount_text, r.share_text, r.rank, r.label) for r in text.collect()}
    assert shown["Rent"] == ("900.00 EUR", "90.0%", 1, "September 2024")
    assert shown["Tea"] == ("5.00 EUR", "0.5%", 5, "September 2024")


def test_statement_numbers_newest_first(spark):
    lines = _lines(spark, [(D(2024, 1, 3), "a", "Expense", 1), (D(2024, 3, 3), "b", "Expense", 2),
                           (D(2024, 3, 3), "c", "Expense", 3), (D(2023, 3, 3), "d", "Expense", 4)])
    got = [(r.line_no, r.transaction_id) for r in report.statement(lines).orderBy("line_no").collect()]
    assert got == [(1, 1), (2, 2), (3, 0), (4, 3)]


def _feed(spark, rows):
    """rows: (ledger_id, feed_pos, id, description, deleted_at, users)."""
    full = [
        (l, p, i, "2024-03-05T23:30:00Z", None, desc, "EUR", None, "2024-03-05T23:30:00Z", deleted,
         {"name": "Rent"}, users)
        for (l, p, i, desc, deleted, users) in rows
    ]
    return spark.createDataFrame(full, schemas.EXPENSE_FEED)


def test_sync_worked_example(spark):
    t = txns(spark, [(1, i, D(2024, 1, 1), 3, "old", "EUR", "One-time") for i in (1, 2, 3, -1)]
             + [(2, 1, D(2024, 1, 1), 3, "other ledger", "EUR", "One-time")])
    s = shares(spark, [(1, i, 0, 5, 5) for i in (1, 2, 3, -1)] + [(2, 1, 0, 5, 5)])
    feed = _feed(spark, [
        (1, 1, 2, "edited", None, [(1, "10.0"), (2, "0.0")]),
        (1, 2, 3, "gone", "2024-03-06T00:00:00Z", [(1, "3.0")]),
        (1, 3, 4, "new", None, [(2, "-4.5")]),
        (1, 3, 4, "new", None, [(2, "-4.5")]),
    ])
    cats = spark.createDataFrame([(1, 1, "Home", [(3, "Rent")])], schemas.CATEGORY_FEED)
    new_t, new_s = sync.sync_ledger(t, s, feed, cats)
    assert sorted((r.ledger_id, r.transaction_id) for r in new_t.collect()) == [(1, -1), (1, 2), (1, 4), (2, 1)]
    assert {r.description for r in new_t.where("transaction_id = 2").collect()} == {"edited"}
    got = sorted((r.transaction_id, r.item_id, r.amount, r.base_amount) for r in new_s.where("ledger_id = 1").collect())
    assert got == [(-1, 0, Decimal("5.0000"), Decimal("5.00")), (2, 0, Decimal("10.0000"), None),
                   (2, 1, Decimal("0.0000"), None), (4, 0, Decimal("-4.5000"), None)]
    again_t, again_s = sync.sync_ledger(new_t, new_s, feed, cats)
    assert sorted(again_t.collect()) == sorted(new_t.collect())
    assert sorted(again_s.collect()) == sorted(new_s.collect())


def test_income_worked_example(spark):
    # made-up typed entries
    entries = spark.createDataFrame([
        (1, 1, "101", "2500", "1.2.2024", "monthly", dt.datetime(2024, 2, 1, 9)),
        (1, 2, " gifts ", "-5", "29.02.2024", "ONE-TIME", dt.datetime(2024, 2, 1, 9)),
        (1, 3, "106", "1,5", "31.02.2024", "daily", dt.datetime(2024, 2, 1, 9)),
        (1, 4, "Salary", "1e3", "01.12.2024", " Weekly ", dt.datetime(2024, 2, 1, 9)),
        (1, 5, None, "nan", "2024-01-01", None, dt.datetime(2024, 2, 1, 9)),
    ], schemas.INCOME_ENTRIES)
    parsed = income.parse_entries(entries)
    valid = {r.entry_id: (r.subcategory_id, r.amount, r.txn_date, r.repeat_interval)
             for r in income.valid_income(parsed).collect()}
    assert valid == {
        1: (101, Decimal("2500.00"), D(2024, 2, 1), "Monthly"),
        2: (103, Decimal("-5.00"), D(2024, 2, 29), "One-time"),
        4: (101, Decimal("1000.00"), D(2024, 12, 1), "Weekly"),
    }
    rejected = {r.entry_id: r.reasons for r in income.rejected_income(parsed).collect()}
    assert rejected == {3: ["category", "amount", "date", "interval"], 5: ["category", "amount", "date", "interval"]}
    stored = txns(spark, [(1, -3, D(2024, 1, 1), 101, "Salary", "EUR", "One-time"), (1, 7, D(2024, 1, 1), 5, "x", "EUR", "x")])
    posted = {r.entry_id: (r.transaction_id, r.description) for r in income.post_income(income.valid_income(parsed), stored).collect()}
    assert posted == {1: (-4, "Salary"), 2: (-5, "Gifts"), 4: (-6, "Salary")}


def test_named_ledger_with_empty_feed_loses_feed_rows(spark):
    t = txns(spark, [(1, 5, D(2024, 1, 1), 3, "old", "EUR", "One-time"),
                     (1, -2, D(2024, 1, 1), 101, "Salary", "EUR", "One-time"),
                     (2, 6, D(2024, 1, 1), 3, "kept", "EUR", "One-time")])
    s = shares(spark, [(1, 5, 0, 1, 1), (1, -2, 0, 9, 9), (2, 6, 0, 1, 1)])
    feed = _feed(spark, [])
    cats = spark.createDataFrame([(1, 1, "Home", [(3, "Rent")])], schemas.CATEGORY_FEED)
    ledgers = spark.createDataFrame([(1,)], "ledger_id bigint")
    new_t, new_s = sync.sync_ledger(t, s, feed, cats, ledgers)
    assert sorted((r.ledger_id, r.transaction_id) for r in new_t.collect()) == [(1, -2), (2, 6)]
    assert sorted((r.ledger_id, r.transaction_id) for r in new_s.collect()) == [(1, -2), (2, 6)]


def test_numbering_with_extreme_ids(spark):
    from tallyspark.operators.numbering import number_rows

    ids = [-(2**63), -5, 0, 7, 2**63 - 1, None]
    df = spark.createDataFrame([(1, i) for i in ids], "g bigint, id bigint")
    out = number_rows(df, ["g"], [F.col("id").asc_nulls_first()], "n")
    got = [(r.id, r.n) for r in out.orderBy("n").collect()]
    assert got == [(None, 1), (-(2**63), 2), (-5, 3), (0, 4), (7, 5), (2**63 - 1, 6)]


def test_unpriced_entries_are_listed_with_occurrences(spark):
    t = txns(spark, [
        (1, 1, D(2024, 1, 1), 1, "Gym", "USD", "weekly"),
        (1, 2, D(2024, 1, 1), 1, "Rent", "EUR", "monthly"),
        (1, 3, D(2024, 1, 1), None, "Odd", "USD", "monthly"),
    ])
    s = shares(spark, [(1, 1, 0, 10, None), (1, 2, 0, 500, 500), (1, 3, 0, 5, None)])
    subs = subcategories(spark, [(1, "Sport")])
    entries = forecast.label_entries(forecast.recurring_entries(t, s), subs)
    got = [(r.transaction_id, r.n_occurrences, r.first_date, r.last_date)
           for r in forecast.unpriced_entries(entries, D(2024, 1, 1), D(2024, 1, 31)).collect()]
    assert got == [(1, 5, D(2024, 1, 1), D(2024, 1, 29))]


def test_anniversaries_from_a_leap_day(spark):
    t = txns(spark, [(1, 1, D(2024, 1, 1), 1, "x", "EUR", "One-time")])
    s = shares(spark, [(1, 1, 0, 1, 1)])
    subs = subcategories(spark, [(1, "x")])
    fb = spark.createDataFrame([(1, Decimal("10.00"))], schemas.FACT_BALANCES)
    daily = forecast.forecast(t, s, subs, fb, D(2024, 2, 29), 3)
    got = sorted(r.date for r in forecast.forecast_anniversaries(daily, D(2024, 2, 29)).collect())
    assert got == [D(2024, 2, 29), D(2025, 2, 28), D(2026, 2, 28), D(2027, 2, 28)]
    assert daily.count() == (D(2027, 2, 28) - D(2024, 2, 29)).days + 1


def test_numbering_by_several_columns(spark):
    from tallyspark.operators.numbering import number_rows

    rows = [(1, d, t, i) for d in (3, 1, 2) for t in (20, 10) for i in range(3)] + [(2, 1, 5, 0)]
    df = spark.createDataFrame(rows, "g bigint, day int, txn bigint, item bigint")
    out = number_rows(df, ["g"], [F.col("day").desc(), F.col("txn"), F.col("item")], "n")
    got = [(r.day, r.txn, r.item) for r in out.where("g = 1").orderBy("n").collect()]
    assert got == sorted(((d, t, i) for _, d, t, i in rows if _ == 1), key=lambda x: (-x[0], x[1], x[2]))
    assert [r.n for r in out.where("g = 1").orderBy("n").collect()] == list(range(1, 19))
    assert out.where("g = 2").first().n == 1


def test_a_large_group_is_numbered_across_partitions(spark):
    from tallyspark.operators.numbering import number_rows

    # Ids that have nothing to do with the dates, nearly all in one group.
    df = spark.range(5000).select(
        (F.col("id") % 500 == 0).cast("int").alias("g"), F.xxhash64("id").alias("txn"), F.pmod(F.hash("id"), F.lit(40)).alias("day")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = number_rows(df, ["g"], [F.col("day").desc(), F.col("txn")], "n").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for group in (0, 1):
        got = sorted((r for r in out if r.g == group), key=lambda r: r.n)
        assert [r.n for r in got] == list(range(1, len(got) + 1))
        assert got == sorted(got, key=lambda r: (-r.day, r.txn))
