"""From raw documents to training tokens, one stage after another.

Every stage takes the documents that its predecessor kept, and all but the last return the
columns of documents.  Each result is written as Parquet and read back for the next stage.

Documents with null or empty texts fail the quality rules and go.  Repeated rows count as equal
documents, of which deduplication keeps one doc_id with all its rows.  Null languages and sources
are a language and a source of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import bpe, exact_dedup, mixing, near_duplicates, quality_rules
from tallyspark.llm.tables import read_table, stored


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, sorted by source as mixing needs it."""
    return near_duplicates.drop_near_duplicates(docs).sortWithinPartitions("source")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source gets its share."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_texts(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``: doc_id and token_ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
