"""Where jobs keep what they write: tables, export runs and stream checkpoints.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor and a restarted driver see them.  Only a local session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, creating a local one if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tallyspark-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``, under ``out_dir`` or the shared folder."""
    root = (out_dir or f"{shared_dir(spark)}/tallyspark").rstrip("/")
    return f"{root}/{job}/{uuid.uuid4().hex}"


def export_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where ``job`` exports its tables: always ``out_dir/job``, or a fresh folder if unset."""
    return f"{out_dir.rstrip('/')}/{job}" if out_dir else run_dir(spark, job)


def ledger_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder under which new ledger versions are written."""
    return (out_dir or f"{shared_dir(spark)}/tallyspark").rstrip("/") + "/ledger"


def new_version_id() -> str:
    """A fresh, never reused name for a ledger version."""
    return uuid.uuid4().hex
