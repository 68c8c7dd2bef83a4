"""Streaming jobs: the expense feed and the rate feed read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.jobs.sync import SYNC_LEDGER_SQL, store_sync
from tallyspark.session import run_dir
from tallyspark.sources.store import read_version
from tallyspark.sources.tables import table_folders
from tallyspark.streaming.latest import fold_changes, read_latest, start_latest_stream

EXPENSE_KEYS = ["ledger_id", "id"]
RATE_KEYS = ["currency"]

LATEST_RATE = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("rate", schemas.RATE),
    ]
)


def _feed_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _landed(spark: SparkSession, data_dir: str, name: str) -> str:
    """A pattern that only the feed's own path matches; file streams read a single
    file only through a pattern."""
    (path,) = table_folders(spark, data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def sync_from_stream(
    spark: SparkSession,
    feed_source: str,
    work: str,
    max_files_per_trigger: int | None = None,
    fold_after: int = 20,
) -> DataFrame:
    """Run the expense-feed stream until all available files are processed and
    return each expense's current record (with ``deleted``).  Progress and
    state live under ``work``; calling again with the same ``work`` resumes.
    Once ``fold_after`` batches have come in, they are folded into the current
    records, so that later runs do not read all history again."""
    stream = _feed_stream(spark, feed_source, schemas.EXPENSE_FEED, max_files_per_trigger)
    query = start_latest_stream(stream, EXPENSE_KEYS, ["feed_pos"], f"{work}/changes", f"{work}/checkpoint")
    query.awaitTermination()
    fold_changes(spark, f"{work}/changes", schemas.EXPENSE_FEED, EXPENSE_KEYS, ["feed_pos"], fold_after)
    current = read_latest(spark, f"{work}/changes", schemas.EXPENSE_FEED, EXPENSE_KEYS, ["feed_pos"])
    return current.withColumn("deleted", F.col("deleted_at").isNotNull())


def stream_sync_ledger(
    spark: SparkSession,
    data_dir: str,
    feed_source: str | None = None,
    work: str | None = None,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply the expense feed, read as a stream, to the stored ledger.

    After the stream has consumed every landed file, the current records are
    merged exactly as a batch sync does; headers and shares are written as one
    new ledger version and the headers are returned.
    """
    work = work or run_dir(spark, "stream_sync", out_dir)
    current = sync_from_stream(spark, feed_source or _landed(spark, data_dir, "expense_feed"), work, max_files_per_trigger)
    root, version = store_sync(spark, data_dir, current, out_dir, latest=lambda records: records)
    return read_version(spark, root, version, "ledger_txns", schemas.LEDGER_TXNS)


def stream_latest_rates(
    spark: SparkSession,
    data_dir: str,
    feed_source: str | None = None,
    work: str | None = None,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per currency, the latest usable EUR quote of the rate feed read as a stream."""
    work = work or run_dir(spark, "stream_rates", out_dir)
    stream = _feed_stream(spark, feed_source or _landed(spark, data_dir, "fx_feed"), schemas.FX_FEED, max_files_per_trigger)
    rate = F.try_element_at(F.col("rates"), F.lit(schemas.BASE_CURRENCY)).cast(schemas.RATE)
    usable = stream.select("currency", "rate_date", rate.alias("rate")).where(
        F.col("rate").isNotNull() & (F.col("rate") != 0)
    )
    query = start_latest_stream(usable, RATE_KEYS, ["rate_date", "rate"], f"{work}/changes", f"{work}/checkpoint")
    query.awaitTermination()
    return read_latest(spark, f"{work}/changes", LATEST_RATE, RATE_KEYS, ["rate_date", "rate"])


# DuckDB SQL stating what each job returns, used by the tests -----------------

STREAM_SYNC_LEDGER_SQL = SYNC_LEDGER_SQL
"""After the whole feed has streamed in, the headers equal the batch sync's."""

STREAM_LATEST_RATES_SQL = """
SELECT currency, max(rate_date) AS rate_date, arg_max(CAST(rates['EUR'] AS DECIMAL(18,8)), rate_date) AS rate
FROM fx_feed WHERE rates['EUR'] IS NOT NULL AND rates['EUR'] <> 0
GROUP BY currency"""
