"""Small hand-made ledgers for the worked cases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyspark import schemas

D = dt.date


def txns(spark, rows):
    """rows: (ledger_id, transaction_id, txn_date, subcategory_id, description, currency, repeat_interval)."""
    full = [
        (l, t, d, None, s, desc, cur, rep, dt.datetime(2024, 1, 1))
        for (l, t, d, s, desc, cur, rep) in rows
    ]
    return spark.createDataFrame(full, schemas.LEDGER_TXNS)


def shares(spark, rows):
    """rows: (ledger_id, transaction_id, item_id, amount, base_amount)."""
    full = [
        (l, t, i, 1, None if a is None else Decimal(str(a)), None if b is None else Decimal(str(b)))
        for (l, t, i, a, b) in rows
    ]
    return spark.createDataFrame(full, schemas.LEDGER_SHARES)


def subcategories(spark, ids_names):
    return spark.createDataFrame(ids_names, schemas.SUBCATEGORY_DIM)
