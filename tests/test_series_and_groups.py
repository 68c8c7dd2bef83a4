"""Recurring series, settled groups and landed records, against plain Python."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

from tallyspark.jobs import ledger
from tallyspark.jobs.landing import land_expenses
from tallyspark.plans.currency import normalize_currency, usable_quotes
from tallyspark.plans.series import GAPS, recurring_series
from tallyspark.sources.tables import Tables
from tests.sql_check import data_dir

PAYMENTS = "ledger_id long, transaction_id long, txn_date date, description string, currency string, amount decimal(18,4)"


def series_by_hand(rows):
    alike = defaultdict(lambda: defaultdict(list))
    for l, t, d, text, cur, a in rows:
        if d is not None:
            alike[l, cur, a, text if text is None else text.strip(" ").lower()][d].append((t, text))
    found = set()
    for (l, cur, a, _), days in alike.items():
        dates = sorted(days)
        fits = [next((n for n, (lo, hi) in GAPS.items() if lo <= (q - p).days <= hi), None) for p, q in zip(dates, dates[1:])]
        at = 0
        while at < len(fits):
            end = at
            while end < len(fits) and fits[end] == fits[at]:
                end += 1
            if fits[at] and end - at >= 2:
                found.add((l, min(days[dates[at]])[0], cur, a, fits[at], dates[at], dates[end], end - at + 1))
            at = end
    return found


def test_planted_series_are_found(spark):
    # Payments made up for the test: regular ones, and irregular ones at random dates.
    pick, start = random.Random(5), dt.date(2022, 1, 31)
    rows, n = [], 0

    def pay(ledger_id, day, text, amount="10"):
        nonlocal n
        n += 1
        rows.append((ledger_id, n, day, text, "EUR", Decimal(amount)))

    for i in range(12):
        pay(1, start + dt.timedelta(7 * i), "Gym ")
        pay(1, start + dt.timedelta(7 * i), "gym")
        pay(2, start + dt.timedelta(round(30.44 * i)), None)
        pay(3, start + dt.timedelta(365 * i), "Insurance", "99.5")
        pay(4, start + dt.timedelta(7 * min(i, 5) + 14 * max(i - 5, 0)), "Cleaning")
    for i in range(300):
        pay(5, start + dt.timedelta(pick.randint(0, 900)), pick.choice(["a", "b"]), pick.choice(["1", "2"]))
    rows.append((1, 9999, None, "gym", "EUR", Decimal(10)))
    got = recurring_series(spark.createDataFrame(rows, PAYMENTS)).collect()
    want = series_by_hand(rows)
    assert {(r.ledger_id, r.transaction_id, r.currency, r.amount, r.interval, r.first_date, r.last_date, r.n_payments) for r in got} == want
    assert len(got) == len(want)
    by_ledger = {(r.ledger_id, r.interval): r for r in got if r.ledger_id < 5}
    assert set(by_ledger) == {(1, "weekly"), (2, "monthly"), (3, "yearly"), (4, "weekly"), (4, "fortnightly")}
    assert by_ledger[4, "weekly"].last_date == by_ledger[4, "fortnightly"].first_date


def test_next_date_in_a_short_month(spark):
    days = [dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31)]
    rows = [(1, i, d, "rent", "EUR", Decimal(1)) for i, d in enumerate(days)]
    assert recurring_series(spark.createDataFrame(rows, PAYMENTS)).first().next_date == dt.date(2024, 2, 28)


def test_groups_are_settled(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    priced = normalize_currency(t.ledger_txns, t.ledger_shares, usable_quotes(t.fx_feed)).collect()
    groups = {(r.ledger_id, r.transaction_id): r.group_id for r in t.ledger_txns.collect() if r.group_id is not None}
    expenses, positions = defaultdict(list), defaultdict(int)
    for s in priced:
        expenses[s.ledger_id, s.transaction_id].append(s)
    for key, own in expenses.items():
        if key in groups and all(s.base_amount is not None for s in own):
            people = sorted({s.user_id for s in own})
            total = int(100 * sum(s.base_amount for s in own))
            for i, user in enumerate(people):
                positions[key[0], groups[key], user] -= total // len(people) + (i < total % len(people))
            for s in own:
                positions[key[0], groups[key], s.user_id] += int(100 * s.base_amount)
    want = {}
    for group in {k[:2] for k in positions}:
        members = sorted((u, p) for (l, g, u), p in positions.items() if (l, g) == group and p)
        debts, claims = [[u, -p] for u, p in members if p < 0], [[u, p] for u, p in members if p > 0]
        while debts:
            paid = min(debts[0][1], claims[0][1])
            want[(*group, debts[0][0], claims[0][0])] = Decimal(paid) / 100
            for side in (debts, claims):
                side[0][1] -= paid
                if not side[0][1]:
                    side.pop(0)
    got = {tuple(r)[:4]: r.amount for r in ledger.settle_groups(spark, folder).collect()}
    assert got == want and len(got) > 10


def test_records_land_once(spark, tmp_path):
    # Records made up for the test; two texts are broken on purpose.
    record = {"ledger_id": 1, "feed_pos": 2**60 + 1, "id": 2**62 + 3, "description": ' "Ü" \\ \n', "users": [{"id": 5, "paid_share": "1.50"}, {"id": 6}]}
    other = record | {"feed_pos": 2, "category": {"name": "Rent"}, "repeat_interval": ""}
    texts = [json.dumps(r, ensure_ascii=False) for r in (record, record, other)]
    texts += [texts[0][:40], json.dumps(record | {"id": "x", "feed_pos": 9}), None]
    delivery = spark.createDataFrame([(t,) for t in texts], "text string")
    for _ in range(2):
        feed = {r.feed_pos: r for r in land_expenses(delivery, str(tmp_path)).collect()}
        assert len(feed) == spark.read.parquet(f"{tmp_path}/expense_feed.parquet").count() == 2
        assert {r.text for r in spark.read.parquet(f"{tmp_path}/broken_expenses.parquet").collect()} == set(texts[3:5])
    landed = feed[2**60 + 1]
    assert (landed.id, landed.description, len(landed.users), landed.category) == (2**62 + 3, ' "Ü" \\ \n', 2, None)
    assert feed[2].category.name == "Rent" and feed[2].repeat_interval == ""
