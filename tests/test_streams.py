"""Streaming merges survive a stop and restart and match the batch result."""

import io
import os
import re
import tempfile
from contextlib import redirect_stdout

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.jobs import streams
from tallyspark.jobs.sync import SYNC_LEDGER_SQL
from tallyspark.jobs.streams import STREAM_LATEST_RATES_SQL
from tallyspark.plans.sync import current_records
from tests.sql_check import assert_same, data_dir, normalized


def _land(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, newest feed positions first (late arrivals)."""
    by_age = Window.orderBy(F.col(order_col).desc())
    bounds = df.select(F.ntile(parts).over(by_age).alias("part"), *df.columns)
    for p in range(1, parts + 1):
        bounds.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{folder}/part={p:03d}")
    return [f"{folder}/part={p:03d}" for p in range(1, parts + 1)]


def test_stream_sync_restarts_and_matches_batch(spark, out_dir):
    src = data_dir("odd")
    feed = spark.read.parquet(f"{src}/expense_feed.parquet")
    staging = tempfile.mkdtemp(prefix="feed-parts-")
    parts = _land(spark, feed, staging, 4, "feed_pos")
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    for p in parts[:2]:
        os.symlink(p, os.path.join(landing, os.path.basename(p)))
    streams.stream_sync_ledger(spark, src, feed_source=f"{landing}/*", work=work, out_dir=out_dir,
                               max_files_per_trigger=1)
    for p in parts[2:]:
        os.symlink(p, os.path.join(landing, os.path.basename(p)))
    headers = streams.stream_sync_ledger(spark, src, feed_source=f"{landing}/*", work=work, out_dir=out_dir,
                                         max_files_per_trigger=1)
    assert_same(headers, SYNC_LEDGER_SQL, src)
    batches = spark.read.parquet(f"{work}/changes").select("batch_id").distinct().count()
    assert batches >= 2


def test_restart_across_a_fold_reads_newer_batches_only(spark):
    feed = spark.read.parquet(f"{data_dir('odd')}/expense_feed.parquet")
    parts = _land(spark, feed, tempfile.mkdtemp(prefix="feed-parts-"), 3, "feed_pos")
    landing, work = (tempfile.mkdtemp(prefix=p) for p in ("feed-landing-", "stream-work-"))
    for p in parts:
        os.symlink(p, os.path.join(landing, os.path.basename(p)))
        current = streams.sync_from_stream(spark, f"{landing}/*", work, 1, fold_after=2 if p == parts[2] else 1)
    want = current_records(feed)
    assert normalized(current.select(want.columns).collect()) == normalized(want.collect())
    folds = spark.read.parquet(f"{work}/changes_folds").count()
    out = io.StringIO()
    with redirect_stdout(out):
        current.explain("formatted")
    pruned = [line for line in out.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert folds == 2 and len(pruned) == 1 and re.search(r"batch_id#\d+L > 1\)", pruned[0])


def test_stream_rates_ignore_late_older_quotes(spark, out_dir):
    src = data_dir("odd")
    fx = spark.read.parquet(f"{src}/fx_feed.parquet")
    landing = tempfile.mkdtemp(prefix="fx-landing-")
    _land(spark, fx, landing, 3, "rate_date")
    work = tempfile.mkdtemp(prefix="fx-work-")
    latest = streams.stream_latest_rates(spark, src, feed_source=f"{landing}/*", work=work,
                                         out_dir=out_dir, max_files_per_trigger=1)
    assert_same(latest, STREAM_LATEST_RATES_SQL, src)
