"""Exact duplicates: 128-bit content hashes, confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_table, stored, with_group_stats
from tallyspark.operators.sizing import broadcast_if_small

#: Digests of repeated texts that are broadcast at most; beyond it Spark shuffles.
BROADCAST_DIGESTS = 500_000


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", digest: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per document with the copy that stays.

    Documents are grouped by ``digest`` of the text.  Inside every group of two or more, the
    least and the greatest text are compared: if they are equal, so are all bytes between
    them.  Groups that mix texts (a collision) are split by SHA-256.

    A null text counts as empty, and all empty texts are copies of each other.  The row with
    the ``keep`` ("smallest" or "largest") doc_id stays.  Rows that repeat a doc_id with the
    same text are all kept or all dropped, and each counts in ``group_size``.  Other columns of ``docs`` are ignored.  An
    empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", digest(F.col("text")).cast("string")
    )
    prints = stored(texts.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256")), "fingerprints")

    repeated = prints.groupBy("digest").count().where("count > 1").select("digest")
    collided = stored(
        texts.join(broadcast_if_small(repeated, BROADCAST_DIGESTS), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
        .where("least <> greatest")
        .select("digest", F.lit(True).alias("mixed")),
        "collisions",
    )
    keyed = prints.join(collided, "digest", "left").select(
        "doc_id",
        "text_sha256",
        F.when(F.col("mixed"), F.concat_ws(":", "digest", "text_sha256")).otherwise(F.col("digest")).alias("content"),
    )
    return with_group_stats(
        keyed,
        "content",
        "doc_id",
        {"keep_id": best("doc_id"), "group_size": F.count("*")},
        {"keep_id": best("keep_id"), "group_size": F.sum("group_size")},
        having=F.col("group_size") > 1,
    ).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` without the rows of documents whose text another document keeps."""
    dropped = stored(exact_duplicates(docs, keep).where("not kept").select("doc_id"), "exact_copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the largest doc_id stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


#: What deduplicate_documents returns.
DEDUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
