"""The three income/expense rules.

Reconciliation, report and forecast each decide differently what counts as
income; each rule is a column expression giving 'Income', 'Expense' or NULL.
Reserved subcategory ids: 99 'Unrecorded Expense', 101..105 typed income,
106 'Unrecorded Income'; category 100 is 'Income'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INCOME = "Income"
EXPENSE = "Expense"

RECONCILE_INCOME_IDS = (100, 106)
"""Inclusive id band counted as income by reconciliation."""
REPORT_INCOME_IDS = (101, 106)
"""Inclusive id band counted as income by the report."""
FORECAST_INCOME_IDS = (100, 200)
FORECAST_EXPENSE_IDS = (1, 99)


def reconcile_flow(description="description", subcategory_id="subcategory_id") -> Column:
    """Income if the description is exactly 'Income' or the id is in 100..106;
    Expense if the description is not NULL and not 'Income' and the id is not
    NULL and outside 100..106; NULL where NULLs leave both open."""
    d = F.col(description) if isinstance(description, str) else description
    s = F.col(subcategory_id) if isinstance(subcategory_id, str) else subcategory_id
    lo, hi = RECONCILE_INCOME_IDS
    income = (d == F.lit(INCOME)) | s.between(lo, hi)
    expense = (d != F.lit(INCOME)) & ~s.between(lo, hi)
    return F.when(income, F.lit(INCOME)).when(expense, F.lit(EXPENSE))


def report_flow(subcategory_id="subcategory_id") -> Column:
    """Income for ids 101..106, Expense for every other id (the join to the
    subcategory table has already dropped unknown ids)."""
    s = F.col(subcategory_id) if isinstance(subcategory_id, str) else subcategory_id
    lo, hi = REPORT_INCOME_IDS
    return F.when(s.between(lo, hi), F.lit(INCOME)).otherwise(F.lit(EXPENSE))


def forecast_flow(known="known_subcategory", subcategory_id="subcategory_id", interval="interval") -> Column:
    """Income for a known id in 100..200, Expense for a known id in 1..99;
    anything else is ignored unless the entry is yearly, then it is income.
    ``known`` is a boolean column: the id exists in the subcategory table."""
    k = F.col(known) if isinstance(known, str) else known
    s = F.col(subcategory_id) if isinstance(subcategory_id, str) else subcategory_id
    i = F.col(interval) if isinstance(interval, str) else interval
    ilo, ihi = FORECAST_INCOME_IDS
    elo, ehi = FORECAST_EXPENSE_IDS
    return (
        F.when(k & s.between(ilo, ihi), F.lit(INCOME))
        .when(k & s.between(elo, ehi), F.lit(EXPENSE))
        .when(F.lower(i) == F.lit("yearly"), F.lit(INCOME))
    )
