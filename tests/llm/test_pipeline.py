import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import mixing
from tests.llm.docs import documents, odd_texts, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs):
    docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")).write.parquet(f"{folder}/documents.parquet")


def test_all_stages(spark, tmp_path):
    texts = [prose(i, 150) for i in range(40)] + [prose(3, 150), prose(4, 149) + " end.", "$ % " * 100] + odd_texts()
    docs = documents(spark, texts, source=lambda i: None if i % 4 == 3 else f"s{i % 4}")
    write(spark, str(tmp_path), docs.repartition(3))
    seen = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The null source weighs 3 again, so no source is cut below its size by much.
    assert seen <= {*range(3), *range(5, 42), 3, 4, 50} and len(seen) > 30
    assert len(seen & {3, 40}) <= 1 and len(seen & {4, 41}) <= 1


def test_empty_table_and_odd_rows(spark, tmp_path):
    write(spark, f"{tmp_path}/none", spark.createDataFrame([], COLUMNS))
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0


@pytest.mark.parametrize("stored_by_source", [True, False])
def test_mix_follows_file_positions(spark, tmp_path, stored_by_source):
    texts = [prose(i, 20 + i % 50) for i in range(600)] + odd_texts()
    docs = documents(spark, texts, source=lambda i: None if i % 4 == 3 else f"s{i % 4}").repartition(5)
    docs = docs.union(docs.where("doc_id = 7")).withColumn("_copies", F.lit("?"))
    if stored_by_source:
        docs.sortWithinPartitions("source").write.parquet(f"{tmp_path}/docs")
        docs = spark.read.parquet(f"{tmp_path}/docs")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    facts = {r.source: r for r in mixing.mix_sources(docs).groupBy("source").agg(F.count("*").alias("n"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()}
    for source, fact in facts.items():
        # As many documents as the source's rate asks for, give or take the one that the offset decides.
        assert abs(taken[source] - fact.n * fact.target / fact["size"]) <= 1
    most = mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert most <= 4  # the repeated row's documents are taken twice each at most
