"""All ledger jobs one after another, each on what the one before stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.jobs import currency, forecast, income, reconcile, report, sync, taxonomy
from tallyspark.operators.recurrence import horizon_end
from tallyspark.session import ledger_root, new_version_id
from tallyspark.sources.store import read_version, version_path


def refresh_ledgers(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = reconcile.AS_OF,
    out_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Sync, income entry, currency conversion, reconciliation, forecast and report.

    Every step stores a ledger version named after ``run`` and the step, and the next one
    reads it; ``<run>-reconciled`` is the final ledger.  Forecast and report are written
    under ``as_of``.  Returns, per real balance, the reconciliation before its gap was
    booked, the id it was booked under (NULL without a gap) and the balance at the end of
    the forecast.
    """
    root, run = ledger_root(spark, out_dir), run or new_version_id()
    at = lambda step: version_path(root, f"{run}-{step}")
    sync.run_sync(spark, data_dir, out_dir, f"{run}-synced")
    taxonomy.sync_subcategories(spark, at("synced"), out_dir, f"{run}-subcategories")
    taxonomy.seed_taxonomy(spark, at("subcategories"), out_dir, f"{run}-taxonomy")
    income.record_income(spark, at("taxonomy"), out_dir, f"{run}-income")
    currency.normalize_currency(spark, at("income"), out_dir, f"{run}-priced")
    gaps, final = reconcile.run_reconcile(spark, at("priced"), as_of, out_dir, f"{run}-reconciled")
    daily = forecast.forecast_balances(spark, final, as_of, out_dir=out_dir)
    report.monthly_report(spark, final, as_of, out_dir)

    booked = read_version(spark, root, f"{run}-reconciled", "adjustments", reconcile.ADJUSTMENT)
    last = daily.where(F.col("date") == F.lit(horizon_end(as_of, forecast.YEARS)))
    return (
        gaps.join(booked.select("ledger_id", F.col("transaction_id").alias("adjustment_id")), "ledger_id", "left")
        .join(last.select("ledger_id", F.col("balance").alias("end_balance")), "ledger_id", "left")
    )
