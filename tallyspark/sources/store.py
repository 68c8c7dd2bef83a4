"""Versioned ledger storage and run-dated exports on plain Parquet.

Parquet has no MERGE or DELETE, and a job must never overwrite the input it is
reading.  Each new state of the ledger is therefore written as a *version*: a
folder holding one sub-folder per written table plus a ``_committed`` marker,
written only after every table of the version has been written successfully,
that names the folders ("parts") making up each table.  A table rewritten by
the version has one part; a table the version only appends to lists the
earlier state's parts followed by the new rows, so posting a few rows never
copies the whole table.  A sync writes the ledger tables by *bucket*, a hash of
the ledger id: buckets of ledgers without changes are listed as they are, and
rows that were appended since are sorted into buckets on the way.  Parts are
never modified once written.  A reader opens
a named version and refuses one without the marker, so an interrupted write
leaves the previous version as the current one.  Choosing which version is
current is left to the caller, who passes its folder to the next job as the
data directory.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.schemas import conform
from tallyspark.sources.tables import COMMIT_MARKER, MARKER_SCHEMA, TRANSACTION_KEY, read_marker, read_table, table_folders

LEDGER_TABLES = ("ledger_txns", "ledger_shares", "subcategory_dim")
"""The stored tables that every full ledger version names."""
NAME_TABLES = ("group_dim", "user_dim", "category_dim")
"""Stored names, which a version has once a job has merged them; until then they are
read from the landed directory."""
STATE_TABLES = ("posted_entries", "synced_feed", "priced_quotes", "report_sums")
"""What earlier jobs did, which only versions have."""


BUCKETS = 16
"""Buckets of ledgers in which a sync writes the ledger tables."""


def ledger_bucket() -> Column:
    """The bucket of a row's ledger."""
    return F.pmod(F.xxhash64("ledger_id"), F.lit(BUCKETS)).cast("int")


def bucket_of(part: str) -> int | None:
    """The bucket whose rows a folder holds, or None if it may hold rows of any ledger."""
    found = re.search(r"/bucket=(\d+)$", part)
    return int(found[1]) if found else None


def version_path(root: str, version: str) -> str:
    """Folder of ``version`` under ``root``."""
    return f"{root.rstrip('/')}/{version}"


class VersionWriter:
    """Writes the tables of one new version, then commits it.

    ``write`` stores a full table with its typed schema (created even when
    empty); ``append`` stores only new rows and lists them after the parts of
    an earlier state of the table, so appending costs as much as the new rows,
    not the whole table.  Both return the version's table as stored, so later
    tables of the same version can be built from it without recomputing its
    lineage.  ``commit`` writes the marker naming every table's parts; a
    version without it was interrupted and is never read.

    With ``source``, the data directory or version that the new state builds on,
    the version becomes a full one: ``commit`` carries over the ledger tables
    that were not written.  Parts of an earlier version are listed.  Tables of a
    plain directory, which its owner may replace, are copied once, unless ``copy``
    is off: then only the tables written here are stored and all others are still
    read from that directory.
    """

    def __init__(self, spark: SparkSession, root: str, version: str, source: str | None = None, copy: bool = True):
        self.spark = spark
        self.root = root
        self.version = version
        self.path = version_path(root, version)
        self.parts: dict[str, list[str]] = {}
        self.source = source
        self.base = read_marker(spark, source) if source else None
        self.copy = copy
        self.unchanged: dict[str, list[str]] = {}

    def earlier_parts(self, name: str) -> list[str]:
        """Folders of a table that only versions have, as ``source`` has it; none on a plain folder."""
        return list(self.base.tables.get(name, [])) if self.base is not None else []

    def _source_parts(self, name: str) -> list[str]:
        if self.base is not None and name in self.base.tables:
            return list(self.base.tables[name])
        target = f"{self.path}/earlier/{name}"
        read_table(self.spark, self.source, name).write.mode("errorifexists").parquet(target)
        return [target]

    def _store(self, name: str, df: DataFrame, schema) -> str:
        if name in self.parts:
            raise ValueError(f"table {name} already written in version {self.version}")
        target = f"{self.path}/{name}"
        conform(df, schema).write.mode("errorifexists").parquet(target)
        return target

    def write(self, name: str, df: DataFrame, schema) -> DataFrame:
        self.parts[name] = [self._store(name, df, schema)]
        return self.spark.read.schema(schema).parquet(*self.parts[name])

    def append(self, name: str, df: DataFrame, schema, base_parts: list[str] | None = None) -> DataFrame:
        """Store ``df`` as new rows of table ``name`` on top of ``base_parts``
        (immutable folders holding the earlier state of the table), by default
        those of ``source``."""
        own = self._store(name, df, schema)
        self.parts[name] = [*(self._source_parts(name) if base_parts is None else base_parts), own]
        return self.spark.read.schema(schema).parquet(*self.parts[name])

    def open_buckets(self, name: str, schema, buckets: Collection[int] | None = None) -> DataFrame:
        """Rows of ``source``'s table that :meth:`rewrite` must write again: those of ``buckets``
        (by default all), and those of parts that are not in buckets yet."""
        stored = self.base is not None and name in self.base.tables
        parts = list(self.base.tables[name]) if stored else table_folders(self.spark, self.source, name)
        rest = [p for p in parts if buckets is None or bucket_of(p) in (None, *buckets)]
        self.unchanged[name] = [p for p in parts if p not in rest]
        return self.spark.read.schema(schema).parquet(*rest) if rest else self.spark.createDataFrame([], schema)

    def rewrite(self, name: str, df: DataFrame, schema) -> DataFrame:
        """Store what became of the rows of :meth:`open_buckets`, by bucket; all other buckets are listed.

        Spark splits the bucket of a very busy ledger over several tasks.  Returns the rows written."""
        target = f"{self.path}/{name}"
        rows = conform(df, schema).withColumn("bucket", ledger_bucket()).hint("rebalance", "bucket")
        rows.write.mode("errorifexists").partitionBy("bucket").parquet(target)
        written = self.spark.read.schema(rows.schema).parquet(target)
        own = [f"{target}/bucket={r.bucket}" for r in written.select("bucket").distinct().collect()]
        self.parts[name] = sorted(self.unchanged.pop(name) + own) or [target]
        return written.drop("bucket")

    def cluster(self, name: str, df: DataFrame, schema, buckets: int) -> None:
        """Store a full table by hash of the transaction key (see ``clustered_table``)."""
        target = f"{self.path}/{name}/clustered={buckets}"
        rows = conform(df, schema).repartition(buckets, *TRANSACTION_KEY)
        table = f"writing_{uuid.uuid4().hex}"
        writer = rows.write.format("parquet").bucketBy(buckets, *TRANSACTION_KEY).sortBy(*TRANSACTION_KEY)
        writer.option("path", target).saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay
        self.parts[name] = [target]

    def commit(self) -> str:
        landed = self.base.landed if self.base is not None else self.source
        earlier = self.base.tables if self.base is not None else {}
        for name in LEDGER_TABLES + NAME_TABLES + STATE_TABLES:
            missing = self.source and self.copy and name in LEDGER_TABLES
            if name not in self.parts and (name in earlier or missing):
                self.parts[name] = self._source_parts(name)
        marker = self.spark.createDataFrame([(self.version, landed, self.parts)], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.path}/{COMMIT_MARKER}")
        return self.path


def write_version(
    spark: SparkSession,
    root: str,
    version: str,
    tables: dict[str, tuple[DataFrame, object]],
) -> str:
    """Write ``tables`` (name -> (DataFrame, schema)) as one committed version."""
    writer = VersionWriter(spark, root, version)
    for name, (df, schema) in tables.items():
        writer.write(name, df, schema)
    return writer.commit()


def is_committed(spark: SparkSession, root: str, version: str) -> bool:
    """Whether ``version`` under ``root`` has its commit marker."""
    return read_marker(spark, version_path(root, version)) is not None


def table_parts(spark: SparkSession, root: str, version: str, name: str) -> list[str]:
    """The folders holding table ``name`` of a committed version."""
    marker = read_marker(spark, version_path(root, version))
    if marker is None:
        raise FileNotFoundError(f"version {version} under {root} is not committed")
    return list(marker.tables[name])


def read_version(spark: SparkSession, root: str, version: str, name: str, schema) -> DataFrame:
    """Read table ``name`` of a committed version."""
    return spark.read.schema(schema).parquet(*table_parts(spark, root, version, name))


def export_run(df: DataFrame, path: str, run_date, fmt: str = "parquet") -> None:
    """Write ``df`` under ``run_date`` into a dataset partitioned by ``run_date``.

    Writing again for the same run date replaces only that run's partition;
    other run dates stay (dynamic partition overwrite).
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported export format {fmt!r}")
    out = df.select(F.lit(run_date).cast("date").alias("run_date"), *df.columns)
    writer = (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .format(fmt)
    )
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def read_export(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read an export written by :func:`export_run`; ``schema`` includes ``run_date``."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*schema.fieldNames())


def export_runs(
    tables: dict[str, DataFrame], root: str, run_date, fmt: str = "parquet", parallel: int = 4
) -> None:
    """Export several independent tables under ``run_date``, as concurrent Spark jobs.

    Each table goes to ``root/<name>``.  Jobs submitted from several threads
    share the cluster, so small tables do not wait for each other; any
    failure is raised once all submitted exports have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [
            pool.submit(export_run, df, f"{root.rstrip('/')}/{name}", run_date, fmt)
            for name, df in tables.items()
        ]
    for f in futures:
        f.result()
