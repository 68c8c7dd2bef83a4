"""Exact row numbers within groups of any size, without one task per group.

A plain ``row_number()`` window over a ledger sends the whole ledger to one
task; a ledger holding a large share of all rows would then bottleneck the job.
Here all rows are range-partitioned in the wanted order and stored once, sorted.
A group then lies in consecutive stretches, at most one per file, and a row's
number is its place in its stretch plus the lengths of the group's earlier
stretches.  Rows move once, however ids and dates relate, and the only window
spans one row per group and file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.sizing import broadcast_if_small
from tallyspark.session import run_dir


def number_rows(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``group_cols`` (never null) in the given order.

    ``order`` must be a total order within a group for the numbers to be deterministic.
    """
    spark, group_cols = df.sparkSession, list(group_cols)
    full_order = [F.col(c).asc() for c in group_cols] + list(order)
    path = run_dir(spark, "numbered")
    ranged = df.repartitionByRange(*full_order).sortWithinPartitions(*full_order).withColumn("_part", F.spark_partition_id())
    ranged.write.parquet(path)
    stored = spark.read.schema(ranged.schema).parquet(path)
    rows = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    stretches = rows.groupBy(*group_cols, "_part", "_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part", "_file").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1
    starts = broadcast_if_small(stretches.select(*group_cols, "_file", before.alias("_start")))
    return rows.join(starts, [*group_cols, "_file"]).select(*df.columns, (F.col("_start") + F.col("_at")).cast("int").alias(name))
