"""Read stored tables and landed feeds from a data directory with explicit schemas.

A data directory holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with the declared schema (never inferring) keeps types stable and lets
Parquet prune columns and push filters into the scan.

A ledger version (see :mod:`tallyspark.sources.store`) is a data directory too:
its stored tables come from the folders its marker names, and landed feeds from
the directory they are delivered to.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyspark.schemas import TABLES

TRANSACTION_KEY = ("ledger_id", "transaction_id")
COMMIT_MARKER = "_committed"
MARKER_SCHEMA = "version string, landed string, tables map<string, array<string>>"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_marker(spark: SparkSession, path: str) -> Row | None:
    """The commit marker of the ledger version at ``path``, or None if it has none."""
    try:
        rows = spark.read.schema(MARKER_SCHEMA).json(f"{path.rstrip('/')}/{COMMIT_MARKER}").take(1)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return rows[0] if rows else None


def table_folders(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The paths holding table ``name`` of a data directory or ledger version."""
    marker = read_marker(spark, data_dir)
    if marker is None:
        return [table_path(data_dir, name)]
    if name in marker.tables:
        return list(marker.tables[name])
    if marker.landed is None:
        raise FileNotFoundError(f"the ledger version {data_dir} has no table {name}")
    return [table_path(marker.landed, name)]


def clustered_table(spark: SparkSession, folder: str, buckets: int, schema) -> DataFrame:
    """A dataset stored by hash of the transaction key, so that joins on the key need no shuffle.

    The session's own catalog is told how the files are laid out; nothing is written."""
    name = f"clustered_{hashlib.md5(folder.encode()).hexdigest()}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    key = ", ".join(TRANSACTION_KEY)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return spark.table(name)


def read_table(
    spark: SparkSession, data_dir: str, name: str, ledger_ids: list[int] | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema, for all
    ledgers or only ``ledger_ids`` (the filter is pushed into the Parquet scan)."""
    folders = table_folders(spark, data_dir, name)
    clustered = re.search(r"/clustered=(\d+)$", folders[0]) if len(folders) == 1 else None
    if clustered:
        df = clustered_table(spark, folders[0], int(clustered[1]), TABLES[name])
    else:
        df = spark.read.schema(TABLES[name]).parquet(*folders)
    if ledger_ids is not None and "ledger_id" in df.columns:
        df = df.where(F.col("ledger_id").isin(list(ledger_ids)))
    return df


def read_expense_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed expense records delivered as JSON lines, with the nested feed schema."""
    return spark.read.schema(TABLES["expense_feed"]).json(path)


class Tables:
    """Lazy access to the tables of one data directory: ``Tables(spark, d).ledger_txns``,
    optionally limited to some ledgers."""

    def __init__(self, spark: SparkSession, data_dir: str, ledger_ids: list[int] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.ledger_ids = ledger_ids

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name, self.ledger_ids)
