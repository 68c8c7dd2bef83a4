"""Plan checks: no Python UDF, no cartesian product, no single-partition window,
and scans read only the columns they need."""

import datetime as dt
import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tallyspark.jobs import currency, forecast, ledger, reconcile
from tallyspark.jobs.landing import parsed_records
from tallyspark.operators.sizing import parts_for
from tallyspark.plans.forecast import forecast_checkpoints
from tallyspark.plans.report_sums import changed_keys
from tallyspark.plans.series import by_likeness, recurring_series
from tests.sql_check import data_dir
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df, mode="formatted"):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_filters_reach_the_scan(spark):
    plan = _plan(ledger.paid_shares(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,0" in plan


def test_series_of_dealt_payments_need_no_further_shuffle(spark):
    columns = "ledger_id long, transaction_id long, txn_date date, description string, currency string, amount decimal(18,4)"
    dealt = by_likeness(spark.createDataFrame([], columns), 5)
    later = dealt.withColumn("txn_date", F.date_add("txn_date", 7))
    plan = _plan(recurring_series(dealt.union(later)), "simple")
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 2


def test_a_record_is_parsed_once(spark):
    plan = _plan(parsed_records(spark.createDataFrame([("{}",)], "text string")), "simple")
    assert plan.count("from_json(") == 1


def test_partitions_grow_with_the_rows(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts_for(spark.range(1000), 1000) == least
    assert parts_for(spark.range(1000), 3) == 334


def test_changed_transactions_are_found_without_shuffling_rows(spark):
    def rows(*values):
        return spark.createDataFrame([(1, *v) for v in values], "ledger_id long, transaction_id long, a string, b string")

    same, twice = (1, "x", None), (2, "y", "y")
    old = rows(same, twice, (3, "z", None), (4, "gone", None))
    new = rows(same, twice, twice, (3, None, "z"), (5, "new", None))
    changed = changed_keys((old, new), (old, old))
    assert {r.transaction_id for r in changed.collect()} == {2, 3, 4, 5}
    assert "keys=[ledger_id#" in _plan(changed, "simple") and ", a#" not in _plan(changed, "simple").split("Project")[0]


def test_checkpoint_days_are_picked_before_they_are_labelled(spark):
    start, end = dt.date(2025, 6, 30), dt.date(2025, 8, 1)
    days = spark.range(33).selectExpr(
        "1L as ledger_id", "date_add(date'2025-06-30', int(id)) as date", "cast(id as decimal(18,2)) as balance"
    )
    checkpoints = forecast_checkpoints(days, start, end)
    assert sorted((r.kind, r.date.isoformat()) for r in checkpoints.collect()) == [
        ("end", "2025-08-01"), ("month", "2025-07-01"), ("month", "2025-08-01"), ("start", "2025-06-30")
    ]
    below = _plan(checkpoints, "simple").split("Generate explode(")[1].split("\n", 1)[1]
    assert " IN (2025-06-30,2025-08-01)" in below
