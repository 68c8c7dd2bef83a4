"""Keep the latest record per key of a stream, restartably and without state.

``foreachBatch`` reduces each micro-batch to the record with the highest position
per key and appends it, tagged with its ``batch_id``, to a *changes* dataset.  A
batch replayed after a restart appends the same rows again, which cannot change
a per-key maximum, and nothing written is ever deleted.  The final table is the
per-key maximum over all change rows, which does not depend on batch boundaries
or arrival order because ``max`` is associative and commutative.

From time to time the changes are *folded*: the latest records so far are written to a
folder of their own, and a note of the last batch in them is added once they are
complete.  Later reads take those records and only the changes of newer batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators.latest import latest_by


def write_changes(path: str, keys: Sequence[str], position: Sequence[str]):
    """A foreachBatch function appending each batch's latest records under its ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            latest_by(batch, keys, position)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("append")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def start_latest_stream(
    stream: DataFrame,
    keys: Sequence[str],
    position: Sequence[str],
    changes_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains the latest record per key into ``changes_path``."""
    writer = (
        stream.writeStream.foreachBatch(write_changes(changes_path, keys, position))
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


FOLDS = "upto long, path string"


def _read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The dataset at ``path``, or None before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _folded_and_newer(spark: SparkSession, changes_path: str, schema: T.StructType) -> tuple[DataFrame | None, DataFrame | None]:
    """Records as last folded, and changes (with ``batch_id``) of the batches since."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    changes, folds = _read(spark, changes_path, full), _read(spark, f"{changes_path}_folds", FOLDS)
    last = folds.orderBy(F.desc("upto"), "path").first() if folds is not None else None
    if last is None:
        return None, changes
    return spark.read.schema(schema).parquet(last.path), changes.where(F.col("batch_id") > last.upto)


def read_latest(
    spark: SparkSession,
    changes_path: str,
    schema: T.StructType,
    keys: Sequence[str],
    position: Sequence[str],
) -> DataFrame:
    """The latest record per key over all stored changes (empty before any batch)."""
    folded, newer = _folded_and_newer(spark, changes_path, schema)
    if newer is None:
        return spark.createDataFrame([], schema)
    rows = newer.drop("batch_id")
    return latest_by(rows if folded is None else folded.unionByName(rows), keys, position).select(*schema.fieldNames())


def fold_changes(
    spark: SparkSession,
    changes_path: str,
    schema: T.StructType,
    keys: Sequence[str],
    position: Sequence[str],
    least_batches: int = 1,
) -> bool:
    """Fold the changes if at least ``least_batches`` batches came since the last time; says whether it did.

    Batches that arrive meanwhile stay for the next fold, and an interrupted fold is never read.
    """
    folded, newer = _folded_and_newer(spark, changes_path, schema)
    if newer is None:
        return False
    batches, upto = newer.select("batch_id").distinct().agg(F.count("*"), F.max("batch_id")).first()
    if batches < max(1, least_batches):
        return False
    rows = newer.where(F.col("batch_id") <= upto).drop("batch_id")
    path = f"{changes_path}_folded/{uuid.uuid4().hex}"
    latest_by(rows if folded is None else folded.unionByName(rows), keys, position).select(*schema.fieldNames()).write.parquet(path)
    spark.createDataFrame([(upto, path)], FOLDS).coalesce(1).write.mode("append").parquet(f"{changes_path}_folds")
    return True
