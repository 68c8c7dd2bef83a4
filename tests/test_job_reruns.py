"""Jobs run twice, and the columns they read."""

import datetime as dt
import io
from contextlib import redirect_stdout
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.jobs import currency, forecast, income, ledger, reconcile, refresh, sync
from tallyspark.plans import income as income_plan
from tallyspark.plans import report as report_plan
from tallyspark.sources.store import ledger_bucket, read_version
from tallyspark.sources.tables import Tables
from tests.sql_check import data_dir, normalized


def plan_of(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_adjustments_are_in_the_new_ledger(spark, tmp_path):
    folder = data_dir("sf0.001")
    booked = reconcile.post_adjustment(spark, folder, out_dir=str(tmp_path)).collect()
    (version,) = [p.name for p in (tmp_path / "ledger").iterdir() if p.is_dir()]
    headers = read_version(spark, str(tmp_path / "ledger"), version, "ledger_txns", schemas.LEDGER_TXNS)
    keys = {(r.ledger_id, r.transaction_id) for r in headers.collect()}
    assert booked and all((r.ledger_id, r.transaction_id) in keys for r in booked)


def test_unused_columns_are_not_read(spark):
    folder = data_dir("sf0.001")
    stale, recurring = plan_of(sync.stale_ids(spark, folder)), plan_of(forecast.recurring_entries(spark, folder))
    assert "description" not in stale and "users" not in stale
    assert "user_id" not in recurring


def test_number_with_line_break_is_rejected(spark):
    # Entries made up for the test.
    rows = [(1, 1, "101", "5", "1.2.2024", "weekly", None), (1, 2, "101\n", "5\n", "1.2.2024\n", "weekly", None)]
    parsed = {r.entry_id: r for r in income_plan.parse_entries(spark.createDataFrame(rows, schemas.INCOME_ENTRIES)).collect()}
    assert parsed[1].amount == Decimal("5.00") and parsed[1].subcategory_id == 101
    assert parsed[2].amount is None and parsed[2].subcategory_id is None and parsed[2].txn_date is None


def test_fold_threshold_below_one_percent(spark):
    rows = [(1, "2024-01", "Rent", Decimal("99.30")), (1, "2024-01", "Tea", Decimal("0.70"))]
    spend = spark.createDataFrame(rows, "ledger_id long, month string, subcategory string, amount decimal(18,2)")
    assert {r.label for r in report_plan.fold_small_slices(spend, "0.005").collect()} == {"Rent", "Tea"}


def test_clustered_ledger_is_joined_without_a_shuffle(spark, tmp_path):
    landed, out = data_dir("sf0.001"), str(tmp_path)
    folder = ledger.cluster_ledger(spark, landed, out, "clustered", buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = ledger.ledger_lines(spark, folder)
        assert "SortMergeJoin" in plan_of(lines) and "Exchange" not in plan_of(lines)
        assert "Exchange" in plan_of(ledger.ledger_lines(spark, landed))
        assert normalized(lines.collect()) == normalized(ledger.ledger_lines(spark, landed).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Later jobs build on it as on any version.
    assert income.record_income(spark, folder, out, version="paid").count() > 0
    assert sync.sync_ledger(spark, f"{out}/ledger/paid", out, version="synced").count() > 0


def test_sync_writes_only_buckets_of_changed_ledgers(spark, tmp_path):
    landed, out = data_dir("sf0.001"), str(tmp_path / "out")
    t, folder = Tables(spark, landed), tmp_path / "landed"
    for name in ("ledger_txns", "ledger_shares", "subcategory_dim", "category_feed", "expense_feed", "income_entries", "category_dim"):
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    sync.sync_ledger(spark, str(folder), out, version="first")
    # Posted income lies outside the buckets until the next sync sorts it in.
    income.record_income(spark, f"{out}/ledger/first", out, version="paid")
    synced = sync.sync_ledger(spark, f"{out}/ledger/paid", out, version="second").count()
    assert synced == Tables(spark, f"{out}/ledger/paid").ledger_txns.count()
    record = t.expense_feed.where("deleted_at is null").orderBy("ledger_id", "feed_pos").limit(1)
    changed = record.withColumn("feed_pos", F.lit(10**12)).withColumn("id", F.lit(10**12)).cache()
    changed.write.mode("append").parquet(f"{folder}/expense_feed.parquet")
    third = sync.sync_ledger(spark, f"{out}/ledger/second", out, version="third")
    ledger_id = changed.first().ledger_id
    assert third.where("transaction_id = 1000000000000").collect()[0].ledger_id == ledger_id
    assert third.count() == synced + 1
    own = spark.createDataFrame([(ledger_id,)], "ledger_id long").select(ledger_bucket()).first()[0]
    for name in ("ledger_txns", "ledger_shares"):
        written = [p.name for p in (tmp_path / "out/ledger/third" / name).iterdir() if p.is_dir()]
        assert written == [f"bucket={own}"]
    full = sync.sync_ledger(spark, str(folder), out, version="full")
    assert normalized(full.where("transaction_id >= 0").collect()) == normalized(third.where("transaction_id >= 0").collect())


def test_income_is_posted_once(spark, tmp_path):
    landed, out = data_dir("sf0.001"), str(tmp_path)
    at = lambda version: f"{out}/ledger/{version}"
    first = income.record_income(spark, landed, out, version="first")
    assert first.count() > 0
    # Other jobs in between keep what was posted.
    sync.sync_ledger(spark, at("first"), out, version="synced")
    assert income.record_income(spark, at("synced"), out, version="second").count() == 0
    assert Tables(spark, at("second")).ledger_txns.count() == Tables(spark, at("synced")).ledger_txns.count()


def test_only_new_income_is_posted(spark, tmp_path):
    landed, out = data_dir("sf0.001"), str(tmp_path / "out")
    t = Tables(spark, landed)
    folder = tmp_path / "landed"
    for name in ("ledger_txns", "ledger_shares", "subcategory_dim", "category_dim"):
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    t.income_entries.where("entry_id % 2 = 0").write.parquet(f"{folder}/income_entries.parquet")
    first = income.record_income(spark, str(folder), out, version="first").collect()
    t.income_entries.where("entry_id % 2 = 1").write.mode("append").parquet(f"{folder}/income_entries.parquet")
    second = income.record_income(spark, f"{out}/ledger/first", out, version="second").collect()
    assert {r.entry_id % 2 for r in first} == {0} and {r.entry_id % 2 for r in second} == {1}
    ids = [(r.ledger_id, r.transaction_id) for r in first + second]
    assert len(set(ids)) == len(ids) == income.validate_income(spark, landed).count()


def test_missing_rates_read_the_shares_once(spark):
    plan = plan_of(currency.missing_rates(spark, data_dir("sf0.001")))
    assert plan.count("ledger_shares.parquet]") == 1


def test_refresh_leaves_nothing_to_reconcile(spark, tmp_path):
    landed, out = data_dir("sf0.001"), str(tmp_path)
    summary = refresh.refresh_ledgers(spark, landed, out_dir=out, run="june").collect()
    final = f"{out}/ledger/june-reconciled"
    assert len(summary) == Tables(spark, landed).fact_balances.count()
    assert all((r.adjustment_id is None) == (r.gap == 0) and r.end_balance is not None for r in summary)
    assert reconcile.reconcile_ledgers(spark, final, out_dir=out).where("gap <> 0").count() == 0
    again = refresh.refresh_ledgers(spark, final, out_dir=out, run="july").collect()
    assert all(r.adjustment_id is None for r in again)
    count = lambda folder: Tables(spark, folder).ledger_txns.count()
    assert count(f"{out}/ledger/july-reconciled") == count(final)
    assert spark.read.parquet(f"{out}/report/monthly_report").count() > 0


def test_second_sync_of_all_tables_changes_nothing(spark, tmp_path):
    landed, out = data_dir("sf0.001"), str(tmp_path)
    assert sync.sync_all_tables(spark, landed, out, "first").count() > 0
    assert sync.sync_all_tables(spark, f"{out}/ledger/first", out, "second").count() == 0
    stored = lambda folder: {(r.ledger_id, r.group_id): r.group_name for r in Tables(spark, folder).group_dim.collect()}
    assert stored(landed).items() <= stored(f"{out}/ledger/second").items()


def test_sync_of_chosen_ledgers_leaves_others(spark, tmp_path):
    landed = data_dir("sf0.001")
    changed = {r.ledger_id for r in sync.sync_all_tables(spark, landed, str(tmp_path / "all")).collect()}
    chosen = min(changed)
    some = sync.sync_all_tables(spark, landed, str(tmp_path / "some"), ledger_ids=[chosen])
    assert len(changed) > 1 and {r.ledger_id for r in some.collect()} == {chosen}
