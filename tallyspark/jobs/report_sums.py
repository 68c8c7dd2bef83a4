"""The job that keeps the stored report sums up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas
from tallyspark.jobs import currency, sync, taxonomy
from tallyspark.plans import report_sums as plan
from tallyspark.plans.report import report_lines
from tallyspark.session import ledger_root, new_version_id
from tallyspark.sources.store import VersionWriter, version_path
from tallyspark.sources.tables import Tables, table_folders

LEDGER = ("ledger_txns", "ledger_shares")


def _sums_folder(spark: SparkSession, data_dir: str) -> str | None:
    """The version that stored the sums known in ``data_dir``; its tables are those they were made from."""
    writer = VersionWriter(spark, "", "", data_dir)
    parts = writer.earlier_parts("report_sums")
    return parts[0].rsplit("/", 1)[0] if parts else None


def _changed(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Transactions whose headers, shares or subcategory names differ between two ledger states.

    Folders that both states list hold the same rows and are not read."""
    old, new, states = Tables(spark, old_dir), Tables(spark, new_dir), []
    for name in LEDGER:
        before, after = (table_folders(spark, d, name) for d in (old_dir, new_dir))
        schema = schemas.TABLES[name]
        rest = [[p for p in mine if p not in theirs] for mine, theirs in ((before, after), (after, before))]
        read = [spark.read.schema(schema).parquet(*r) if r else spark.createDataFrame([], schema) for r in rest]
        states.append(read)
    keys = plan.changed_keys(*states)
    names = plan.renamed(old.subcategory_dim, new.subcategory_dim)
    for headers in (old.ledger_txns, new.ledger_txns):
        keys = keys.union(headers.join(names, "subcategory_id", "left_semi").select("ledger_id", "transaction_id"))
    return keys.distinct()


def update_report_sums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Sync and price the ledger, and bring the stored monthly report sums up to date from what changed.

    The new version stores the sums; a later run starts from them and reads only
    folders that have changed since.  The first run on a ledger without stored sums adds up its old
    state once.  Returns every sum before and after, unchanged ones included.
    """
    root, version = ledger_root(spark, out_dir), version or new_version_id()
    at = lambda step: version_path(root, f"{version}-{step}")
    sync.run_sync(spark, data_dir, out_dir, f"{version}-synced")
    taxonomy.sync_subcategories(spark, at("synced"), out_dir, f"{version}-subcategories")
    currency.normalize_currency(spark, at("subcategories"), out_dir, f"{version}-priced")

    stored = _sums_folder(spark, data_dir)
    old, new = Tables(spark, stored or data_dir), Tables(spark, at("priced"))
    state = lambda t: (t.ledger_txns, t.ledger_shares, t.subcategory_dim)
    sums = old.report_sums if stored else plan.summed_cells(report_lines(*state(old)))
    writer = VersionWriter(spark, root, version, at("priced"))
    keys = writer.write("changed_transactions", _changed(spark, old.data_dir, new.data_dir), schemas.TRANSACTION_KEYS)
    changes = plan.updated_sums(sums, keys, state(old), state(new))
    changes = writer.write("report_changes", changes, schemas.REPORT_CHANGES)
    writer.write("report_sums", changes.where("n_lines > 0"), schemas.REPORT_SUMS)
    writer.commit()
    return changes
