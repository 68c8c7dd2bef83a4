"""Suggested subcategories against a plain computation over all subcategories."""

import math
import random
import re
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.plans.suggest import COMMON_WEIGHT, OWN_WEIGHT, suggest_subcategories

TXNS = "ledger_id long, transaction_id long, txn_date date, description string, subcategory_id int"
SHARES = "ledger_id long, transaction_id long, item_id long, amount decimal(18,4), base_amount decimal(18,2)"
NAMES = [(1, "Rent"), (2, "Sports"), (3, "Food"), (4, "Never used"), (99, "Unrecorded Expense"), (101, "Salary")]


def tables(spark, rows):
    """Headers with one paid share each, made up for the test."""
    txns = [(ledger, i, None, text, sub) for i, (ledger, text, _, sub) in enumerate(rows)]
    shares = [(ledger, i, 1, Decimal(5), None if eur is None else Decimal(eur)) for i, (ledger, _, eur, _) in enumerate(rows)]
    return spark.createDataFrame(txns, TXNS), spark.createDataFrame(shares, SHARES), spark.createDataFrame(NAMES, "subcategory_id int, subcategory string")


def clues(text, eur):
    said = None if text is None else text.strip(" ").lower()
    found = set() if said is None else {("all", said), *(("word", w) for w in re.findall(r"[^\s!-/:-@\[-`{-~]+", said))}
    return found | ({("size", math.floor(math.log2(float(eur))))} if eur and float(eur) > 0 else set())


def by_hand(rows):
    """Probability of each candidate, by the full formula of every clue."""
    filed = [(ledger, clues(t, e), s) for ledger, t, e, s in rows if s in (1, 2, 3, 4) and t != "Income"]
    n_sub, n_own = Counter(s for _, _, s in filed), Counter((ledger, s) for ledger, _, s in filed)
    n_clue = Counter(c for _, found, _ in filed for c in found)
    n_pair = Counter((c, s) for _, found, s in filed for c in found)
    n_own_pair = Counter((ledger, c, s) for ledger, found, s in filed for c in found)
    out = {}
    for i, (ledger, text, eur, sub) in enumerate(rows):
        if sub in dict(NAMES) or text == "Income":
            continue
        found, scores = clues(text, eur), {}
        for s in n_sub:
            if not any((c, s) in n_pair for c in found):
                continue
            p = math.log(n_own[ledger, s] + OWN_WEIGHT * n_sub[s] / len(filed))
            for c in found:
                if c in n_clue:
                    common = (n_pair[c, s] + COMMON_WEIGHT * n_clue[c] / len(filed)) / (n_sub[s] + COMMON_WEIGHT)
                    p += math.log((n_own_pair[ledger, c, s] + OWN_WEIGHT * common) / (n_own[ledger, s] + OWN_WEIGHT))
                else:  # a clue that nobody has seen tells only how much was filed
                    p += math.log(COMMON_WEIGHT / (n_sub[s] + COMMON_WEIGHT) * OWN_WEIGHT / (n_own[ledger, s] + OWN_WEIGHT))
            scores[s] = p
        total = sum(math.exp(p - max(scores.values())) for p in scores.values()) if scores else None
        out[i] = (min(s for s in scores if math.isclose(scores[s], max(scores.values()), abs_tol=1e-8)), 1 / total) if scores else (None, None)
    return out


def test_suggestions_equal_the_full_formula(spark):
    pick = random.Random(3)
    texts = ["Gym", "gym fee", "Flat, rent", "rent", "Dinner out", "dinner", None, "", "Income", "晩ご飯 🍕"]
    rows = [(pick.randint(1, 4), pick.choice(texts), pick.choice(["3", "40", "900.5", "0", None]), pick.choice([1, 2, 3, 99, 101, None, 777])) for _ in range(400)]
    rows += [(9, "nobody knows", None, None), (9, "nobody knows gym", "41", None)]
    got = {r.transaction_id: r for r in suggest_subcategories(*tables(spark, rows)).collect()}
    want = by_hand(rows)
    assert got.keys() == want.keys()
    for i, (sub, confidence) in want.items():
        assert got[i].subcategory_id == sub and got[i].subcategory == dict(NAMES).get(sub)
        assert got[i].confidence is None if sub is None else math.isclose(got[i].confidence, confidence, rel_tol=1e-6)
    assert got[400].subcategory_id is None and got[401].subcategory_id is not None


def test_own_habits_come_first(spark):
    # Everyone files the gym under sports, but the owner of ledger 2 under food.
    rows = [(1, "Gym", "30", 2)] * 30 + [(2, "gym", "30", 3)] * 6 + [(1, "Flat", "900", 1)] * 10
    rows += [(1, "GYM ", "30", None), (2, "Gym", "31", None), (3, "gym", None, None), (3, "flat", "901", 12345)]
    got = suggest_subcategories(*tables(spark, rows)).orderBy("transaction_id").collect()
    assert [r.subcategory for r in got] == ["Sports", "Food", "Sports", "Rent"]
    assert got[3].amount == Decimal("901.00") and got[2].amount == 0


def test_nothing_filed_or_nothing_missing(spark):
    txns, shares, names = tables(spark, [(1, "Gym", "30", None)])
    assert [r.subcategory_id for r in suggest_subcategories(txns, shares, names).collect()] == [None]
    assert suggest_subcategories(txns.where(F.lit(False)), shares, names).count() == 0
    typed = [t.withColumn("transaction_id", F.lit(-1).cast("long")) for t in (txns, shares)]
    assert suggest_subcategories(*typed, names).count() == 0
