"""Properties over the real tables: idempotence, conservation, partition independence."""

from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.jobs.forecast import AS_OF
from tallyspark.plans import currency, forecast, report, sync
from tallyspark.sources.tables import Tables
from tests.sql_check import data_dir, normalized


def _t(spark):
    return Tables(spark, data_dir("odd"))


def test_sync_twice_changes_nothing(spark):
    t = _t(spark)
    once_t, once_s = sync.sync_ledger(t.ledger_txns, t.ledger_shares, t.expense_feed, t.category_feed)
    twice_t, twice_s = sync.sync_ledger(once_t, once_s, t.expense_feed, t.category_feed)
    assert normalized(once_t.collect()) == normalized(twice_t.collect())
    assert normalized(once_s.collect()) == normalized(twice_s.collect())


def test_synced_shares_all_have_headers(spark):
    t = _t(spark)
    new_t, new_s = sync.sync_ledger(t.ledger_txns, t.ledger_shares, t.expense_feed, t.category_feed)
    synced = t.expense_feed.select("ledger_id").distinct()
    orphans = new_s.join(synced, "ledger_id", "left_semi").join(new_t, ["ledger_id", "transaction_id"], "left_anti")
    assert orphans.count() == 0


def test_currency_twice_changes_nothing(spark):
    t = _t(spark)
    quotes = currency.usable_quotes(t.fx_feed)
    once = currency.normalize_currency(t.ledger_txns, t.ledger_shares, quotes)
    twice = currency.normalize_currency(t.ledger_txns, once, quotes)
    assert normalized(once.collect()) == normalized(twice.collect())


def test_fold_keeps_month_totals(spark):
    t = _t(spark)
    cells = report.monthly_cells(report.report_lines(t.ledger_txns, t.ledger_shares, t.subcategory_dim))
    spend = report.spend_by_subcategory(cells)
    before = spend.groupBy("ledger_id", "month").agg(F.sum("amount").alias("a"))
    after = report.fold_small_slices(spend).groupBy("ledger_id", "month").agg(F.sum("amount").alias("a"))
    assert normalized(before.collect()) == normalized(after.collect())
    shares = report.subcategory_share(spend).groupBy("ledger_id", "month").agg(F.sum("pct").alias("p"))
    assert all(r.p is None or abs(r.p - 100) < 1e-6 for r in shares.collect())


def test_last_balance_is_opening_plus_later_flows(spark):
    t = _t(spark)
    daily = forecast.forecast(t.ledger_txns, t.ledger_shares, t.subcategory_dim, t.fact_balances, AS_OF, 3)
    net = F.when(F.col("date") > F.lit(AS_OF), F.col("incomes") - F.col("expenses")).otherwise(0)
    summary = daily.groupBy("ledger_id").agg(
        F.sum(net).alias("net"), F.max_by("balance", "date").alias("last"), F.count("*").alias("days")
    ).join(t.fact_balances, "ledger_id")
    for r in summary.collect():
        assert r.days == 1097
        assert r.last == (r.fact_balance + r.net).quantize(Decimal("0.01"))


def test_results_do_not_depend_on_partitioning(spark):
    t = _t(spark)
    shuffled_txns = t.ledger_txns.repartition(13, "description")
    shuffled_shares = t.ledger_shares.repartition(3)
    a = report.statement(report.report_lines(t.ledger_txns, t.ledger_shares, t.subcategory_dim))
    b = report.statement(report.report_lines(shuffled_txns, shuffled_shares, t.subcategory_dim))
    assert normalized(a.collect()) == normalized(b.collect())


def test_one_ledgers_report_ignores_other_ledgers(spark):
    t = _t(spark)
    lid = t.fact_balances.orderBy("ledger_id").first().ledger_id
    def only(df):
        return df.where(F.col("ledger_id") == lid)
    full = report.monthly_report(report.monthly_cells(report.report_lines(t.ledger_txns, t.ledger_shares, t.subcategory_dim)))
    alone = report.monthly_report(report.monthly_cells(report.report_lines(only(t.ledger_txns), only(t.ledger_shares), t.subcategory_dim)))
    assert normalized(only(full).collect()) == normalized(alone.collect())


def test_second_reconciliation_books_nothing(spark, out_dir):
    from tallyspark import schemas
    from tallyspark.jobs import reconcile as reconcile_job
    from tallyspark.plans import reconcile as reconcile_plan
    from tallyspark.session import ledger_root
    from tallyspark.sources.store import read_version

    folder = data_dir("odd")
    gaps, path = reconcile_job.run_reconcile(spark, folder, out_dir=out_dir)
    assert gaps.where("gap <> 0").count() > 0
    root, version = ledger_root(spark, out_dir), path.rstrip("/").rsplit("/", 1)[1]
    txns = read_version(spark, root, version, "ledger_txns", schemas.LEDGER_TXNS)
    shares = read_version(spark, root, version, "ledger_shares", schemas.LEDGER_SHARES)
    t = Tables(spark, folder)
    again = reconcile_plan.reconcile(txns, shares, t.friend_feed, currency.usable_quotes(t.fx_feed),
                                     t.fact_balances, reconcile_job.AS_OF)
    assert {r.gap for r in again.collect()} == {Decimal("0.00")}
    assert reconcile_plan.post_adjustment(again, txns, reconcile_job.AS_OF).count() == 0
    assert txns.count() == t.ledger_txns.count() + gaps.where("gap <> 0").count()
