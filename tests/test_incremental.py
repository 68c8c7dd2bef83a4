"""Jobs that continue from an earlier version end where a full run ends."""

from pyspark.sql import functions as F

from tallyspark.jobs import currency, report_sums
from tallyspark.plans.report import report_lines
from tallyspark.plans.report_sums import summed_cells
from tallyspark.sources.tables import Tables
from tests.sql_check import data_dir, normalized

TABLES = ("ledger_txns", "ledger_shares", "subcategory_dim", "category_dim", "category_feed", "expense_feed", "fx_feed")


def landed_copy(spark, folder):
    t = Tables(spark, data_dir("sf0.001"))
    for name in TABLES:
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    return Tables(spark, str(folder))


def full_sums(spark, folder):
    t = Tables(spark, folder)
    return summed_cells(report_lines(t.ledger_txns, t.ledger_shares, t.subcategory_dim))


def test_late_quote_reprices_what_a_full_run_reprices(spark, tmp_path):
    t, out = landed_copy(spark, tmp_path / "landed"), str(tmp_path / "out")
    first = currency.normalize_currency(spark, t.data_dir, out, "first")
    same = currency.normalize_currency(spark, f"{out}/ledger/first", out, "same")
    assert not [p for p in (tmp_path / "out/ledger/same/ledger_shares").iterdir() if p.is_dir()]
    assert normalized(same.collect()) == normalized(first.collect())
    # A quote made up for the test, for a date that had none.
    used = t.ledger_txns.where("currency = 'USD' and dayofweek(txn_date) = 1 and year(txn_date) > 2018").orderBy("ledger_id", "transaction_id").first()
    late = spark.createDataFrame([("USD", used.txn_date, {"EUR": "3.5"})], "currency string, rate_date date, rates map<string, string>")
    late.withColumn("rates", F.col("rates").cast("map<string, decimal(18,8)>")).write.mode("append").parquet(f"{t.data_dir}/fx_feed.parquet")
    second = currency.normalize_currency(spark, f"{out}/ledger/first", out, "second")
    full = currency.normalize_currency(spark, t.data_dir, out, "full")
    assert normalized(second.collect()) == normalized(full.collect()) != normalized(first.collect())


def test_report_sums_follow_changes(spark, tmp_path):
    t, out = landed_copy(spark, tmp_path / "landed"), str(tmp_path / "out")
    first = report_sums.update_report_sums(spark, t.data_dir, out, "first")
    columns = ["ledger_id", "month", "flow_type", "subcategory", "amount", "n_lines"]
    old = first.where("old_lines > 0").select(*columns[:4], "old_amount", "old_lines")
    assert normalized(old.collect()) == normalized(full_sums(spark, t.data_dir).collect())
    kept = first.where("n_lines > 0").select(columns)
    assert normalized(kept.collect()) == normalized(full_sums(spark, f"{out}/ledger/first").collect())
    again = report_sums.update_report_sums(spark, f"{out}/ledger/first", out, "again")
    assert again.where("old_amount <> amount or old_lines <> n_lines").isEmpty() and again.count() == kept.count()

    # One expense moves to another month and one is deleted, both made up from landed records.
    live = t.expense_feed.where("deleted_at is null and date is not null").orderBy(F.desc("feed_pos"), "ledger_id").limit(2).cache()
    one, two = (live.where(F.col("id") == r.id).withColumn("feed_pos", F.lit(10**12)) for r in live.collect())
    edited = one.withColumn("date", F.lit("2019-02-03")).unionByName(two.withColumn("deleted_at", F.lit("2025-01-01T00:00:00Z"))).cache()
    edited.count()
    edited.write.mode("append").parquet(f"{t.data_dir}/expense_feed.parquet")
    third = report_sums.update_report_sums(spark, f"{out}/ledger/again", out, "third")
    assert 0 < third.where("old_lines <> n_lines").count() < 8
    assert normalized(third.where("n_lines > 0").select(columns).collect()) == normalized(full_sums(spark, f"{out}/ledger/third").collect())
    assert spark.read.parquet(f"{out}/ledger/third/changed_transactions").count() <= 2
