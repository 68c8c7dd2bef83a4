"""Landing of fetched expense records in the expense feed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.sizing import broadcast_if_small
from tallyspark.schemas import EXPENSE_FEED
from tallyspark.session import run_dir
from tallyspark.sources.tables import table_path

RECORD = ["ledger_id", "feed_pos"]


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """What has landed at ``path`` so far; nothing before the first landing."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def parsed_records(texts: DataFrame) -> DataFrame:
    """The record in each text, or the text itself as ``_broken`` if it is not one whole record, numbered by ``_row``."""
    schema = T.StructType([*EXPENSE_FEED.fields, T.StructField("_broken", T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}
    # Unlike a plain column, a generated row is not parsed again by every expression that reads it.
    record = F.inline(F.array(F.from_json("text", schema, options)))
    whole = F.col("_broken").isNull() & F.col("ledger_id").isNotNull() & F.col("feed_pos").isNotNull()
    return texts.where("text is not null").select("text", record).select(
        *EXPENSE_FEED.names, F.when(~whole, F.col("text")).alias("_broken"), F.monotonically_increasing_id().alias("_row")
    )


def land_expenses(texts: DataFrame, data_dir: str) -> DataFrame:
    """Append expense records, delivered as JSON ``text``, to the expense feed of ``data_dir``.

    Records are typed, and each (ledger_id, feed_pos) lands once: copies in one delivery and
    records that landed before are dropped, so an interrupted landing can be run again.  A text
    that is not one whole record is kept as delivered in ``broken_expenses``, once.  Null texts are dropped.
    Returns the feed.
    """
    spark = texts.sparkSession
    feed, aside = table_path(data_dir, "expense_feed"), table_path(data_dir, "broken_expenses")
    read = parsed_records(texts)
    path = run_dir(spark, "parsed")
    read.write.parquet(path)
    parsed = spark.read.schema(read.schema).parquet(path)

    # Copies are found by their keys alone, so that whole records are not shuffled.
    records = parsed.where("_broken is null")
    landed = _stored(spark, feed, EXPENSE_FEED).select(*RECORD, F.lit(-1).cast("bigint").alias("_row"))
    keys = records.select(*RECORD, "_row").union(landed).groupBy(*RECORD)
    repeated = keys.agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    records.join(broadcast_if_small(repeated), RECORD, "left").where("_first is null or _first = _row").select(
        *EXPENSE_FEED.names
    ).write.mode("append").parquet(feed)
    broken = parsed.where("_broken is not null").select(F.col("_broken").alias("text")).distinct()
    broken.join(_stored(spark, aside, broken.schema), "text", "left_anti").write.mode("append").parquet(aside)
    return spark.read.schema(EXPENSE_FEED).parquet(feed)
