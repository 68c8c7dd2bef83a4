"""Versioned storage and run-dated exports round-trip and never clobber."""

import datetime as dt
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.sources.store import VersionWriter, is_committed, read_version, table_parts
from tallyspark.sources.tables import Tables
from tests.sql_check import data_dir, normalized


def test_uncommitted_version_is_not_read(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    txns = Tables(spark, data_dir("sf0.001")).ledger_txns
    done = VersionWriter(spark, root, "v1")
    done.write("ledger_txns", txns, schemas.LEDGER_TXNS)
    done.commit()
    broken = VersionWriter(spark, root, "v2")
    broken.write("ledger_txns", txns.limit(3), schemas.LEDGER_TXNS)
    assert is_committed(spark, root, "v1") and not is_committed(spark, root, "v2")
    with pytest.raises(FileNotFoundError):
        read_version(spark, root, "v2", "ledger_txns", schemas.LEDGER_TXNS)
    back = read_version(spark, root, "v1", "ledger_txns", schemas.LEDGER_TXNS)
    assert normalized(back.collect()) == normalized(txns.collect())
    with pytest.raises(Exception):
        done.write("ledger_txns", txns, schemas.LEDGER_TXNS)


def test_append_writes_only_new_rows(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    txns = Tables(spark, data_dir("sf0.001")).ledger_txns
    first = VersionWriter(spark, root, "v1")
    first.write("ledger_txns", txns, schemas.LEDGER_TXNS)
    first.commit()
    extra = txns.limit(2).withColumn("transaction_id", F.col("transaction_id") * -1 - 10**9)
    second = VersionWriter(spark, root, "v2")
    base = table_parts(spark, root, "v1", "ledger_txns")
    second.append("ledger_txns", extra, schemas.LEDGER_TXNS, base)
    second.commit()
    assert table_parts(spark, root, "v2", "ledger_txns") == base + [f"{root}/v2/ledger_txns"]
    own = spark.read.parquet(f"{root}/v2/ledger_txns")
    assert own.count() == 2
    both = read_version(spark, root, "v2", "ledger_txns", schemas.LEDGER_TXNS)
    assert normalized(both.collect()) == normalized(txns.unionByName(extra).collect())
    assert read_version(spark, root, "v1", "ledger_txns", schemas.LEDGER_TXNS).count() == txns.count()
