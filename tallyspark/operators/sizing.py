"""Broadcast a join side only after checking its size.

A side that is small by nature (one row per currency, per calendar day, per
ledger) is computed once and stored as Parquet in the shared checkpoint
folder, which also cuts its lineage.  The stored copy is counted (from file
footers) and hinted for broadcast only when it has at most ``max_rows`` rows;
otherwise it is returned as is and Spark plans a shuffle join, with adaptive
skew handling.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import shared_dir

BROADCAST_MAX_ROWS = 2_000_000


def parts_for(df: DataFrame, most: int) -> int:
    """Partitions into which ``df`` is dealt so that a task gets about ``most`` rows, however large ``df`` is.

    Never fewer than the session's number of shuffle partitions."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // most))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` stored once, hinted for broadcast when it has at most ``max_rows`` rows."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tallyspark/_small/{uuid.uuid4().hex}"
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored
