"""Intermediate tables, and statistics of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import run_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Sub-groups into which the rows of one group are dealt.
SALTS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files, so a lost executor never repeats the work behind them.
    """
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group_stats(
    rows: DataFrame,
    key: str,
    row_id: str,
    first: dict[str, Column],
    then: dict[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Each row of ``rows`` with statistics of its group, however large the group is.

    Rows are counted per (key, salt), ``first``, and those sums per key, ``then``.  The result
    goes back to every salt that the key has, so the join deals a hot key over ``SALTS``
    tasks.  Groups that ``having`` leaves out give nulls.  ``key`` must not hold nulls.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int"))
    parts = salted.groupBy(key, "_salt").agg(*[c.alias(n) for n, c in first.items()])
    totals = parts.groupBy(key).agg(*[c.alias(n) for n, c in then.items()], F.collect_list("_salt").alias("_salts"))
    if having is not None:
        totals = totals.where(having)
    spread = totals.withColumn("_salt", F.explode("_salts")).drop("_salts")
    return salted.join(spread, [key, "_salt"], "left").drop("_salt")
