import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import exact_dedup, mixing, quality_rules
from tests.llm.docs import SCHEMA, documents, odd_texts, prose, words


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates_match_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM read_parquet('{folder}/documents.parquet')")
    want = con.execute(exact_dedup.DEDUPLICATE_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.deduplicate_documents(spark, folder).collect())) == sorted(want)


def test_exact_duplicates_odd_rows(spark):
    docs = documents(spark, odd_texts())
    got = by_id(exact_dedup.exact_duplicates(docs))
    assert (got[1].keep_id, got[0].kept, got[1].kept, got[2].kept) == (0, True, False, True)
    assert (got[6].keep_id, got[6].group_size) == (5, 2)
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_colliding_digests_are_told_apart(spark):
    docs = documents(spark, ["ab", "cd", "ab", "efg"])
    got = by_id(exact_dedup.exact_duplicates(docs, digest=F.length))
    assert [got[i].keep_id for i in range(4)] == [0, 1, 0, 3]


def test_targets_refill_from_full_sources(spark):
    sources = spark.createDataFrame([("0a", 10), ("0b", 100), ("0c", 100)], "origin string, source_size long")
    got = {r.origin: r.target for r in mixing.source_targets(sources).collect()}
    # 315 words: a is full at 20, and b and c share 295 by 1 to 2, where c would be full at 200.
    assert got["0a"] == 20 and got["0b"] == pytest.approx(98.333, abs=0.01) and got["0c"] == pytest.approx(196.667, abs=0.01)


def test_mix_comes_near_targets(spark):
    docs = documents(spark, [prose(i, 20 + i % 50) for i in range(600)] + odd_texts(), source=lambda i: None if i % 4 == 3 else f"s{i % 4}")
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken <= 2 * r.size for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def repeated_by_hand(found):
    at, covered = {}, set()
    for i in range(len(found) - 7):
        at.setdefault(tuple(found[i : i + 8]), []).append(i)
    for places in at.values():
        if len(places) > 1:
            covered.update(p + k for p in places for k in range(8))
    return len(covered)


def test_quality_counts_and_verdicts(spark):
    line = prose(3, 12)
    texts = [prose(i, 150) for i in range(40)] + [f"{line}\n{prose(5, 9)}\n{line}\n \n ", "a b c d e f g h " * 9]
    junk = " ".join(w + "$#%" for w in prose(9, 150).split())
    got = by_id(quality_rules.quality_rules(documents(spark, [*texts, junk, *odd_texts()])))
    for i, text in enumerate([*texts, junk, *odd_texts()]):
        found, r = words(text), got[i]
        assert (r.n_words, r.word_chars) == (len(found), sum(map(len, found)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.n_repeat_words == repeated_by_hand(found)
        assert r.base_failed == (len(found) < 20 or 100 * r.n_repeat_words > 30 * len(found))
    assert got[40].n_dup_lines == 1
    assert all(got[i].kept for i in range(40)) and not got[42].kept and not got[41].kept
    assert quality_rules.quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
