import pytest

from tallyspark.llm import fingerprints
from tests.llm.docs import SCHEMA, documents, odd_texts, prose
from tests.llm.test_similarity_and_models import edited, linked_by_hand


def common_share(a, b):
    sets = [{(t + "\0" * 5)[i : i + 6] for i in range(len(t))} for t in (a or "", b or "")]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if any(sets) else 1.0


def test_likeness_estimates_common_shingles(spark):
    texts = [prose(i, 30 + 10 * i) for i in range(30)] + odd_texts() + ["x\0y", "\U0001f600 pile", prose(7, 40_000)]
    others = [edited(t, i, 1 + i) if i < 30 else t for i, t in enumerate(texts)]
    rows = [(i, t, o, texts[i - 1], i, "old") for i, (t, o) in enumerate(zip(texts, others))]
    table = spark.createDataFrame(rows, "doc_id long, text string, changed string, before string, n long, fingerprint string")
    got = {r.doc_id: r for r in fingerprints.fingerprinted(table, "text", ["changed", "before"]).collect()}
    assert len(got) == len(rows)
    for i, text, changed, before, n, _ in rows:
        r = got[i]
        assert r.n == n and len(r.fingerprint) == 4 * fingerprints.PERMUTATIONS
        assert r.near_changed == pytest.approx(common_share(text, changed), abs=0.2)
        assert r.near_before == pytest.approx(common_share(text, before), abs=0.2)
        assert r.before_fingerprint == got[i - 1 if i else len(rows) - 1].fingerprint
    errors = [got[i].near_changed - common_share(t, o) for i, (t, o) in enumerate(zip(texts, others))]
    assert abs(sum(errors) / len(errors)) < 0.02


def test_pieces_do_not_change_a_fingerprint(monkeypatch):
    texts = [prose(1, 900), "", "a", prose(2, 50), "é" * 300]
    whole = fingerprints.signatures(texts)
    monkeypatch.setattr(fingerprints, "PIECE", 100)
    assert (fingerprints.signatures(texts) == whole).all()


def test_banded_documents_equal_all_pairs(spark):
    texts = [prose(i % 12, 200) if i % 3 else edited(prose(i % 12, 200), i, 1 + i % 9) for i in range(60)] + odd_texts()[:7]
    got = fingerprints.similar_documents(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: root for i, (_, root) in linked_by_hand(texts, 5).items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert fingerprints.similar_documents(nothing).count() == 0
    assert fingerprints.fingerprinted(nothing, "text", ["lang"]).count() == 0
