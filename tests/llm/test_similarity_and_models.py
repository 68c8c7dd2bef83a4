import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.llm import compression_quality, language_model, near_duplicates, repeated_passages
from tests.llm.docs import SCHEMA, documents, odd_texts, prose, words


def edited(text, seed, n):
    pick, found = random.Random(seed), text.split()
    for at in pick.sample(range(len(found)), n):
        found[at] = f"edit{pick.random()}"
    return " ".join(found)


def linked_by_hand(texts, size):
    sets = []
    for text in texts:
        found = [w.lower() if w.isascii() else w for w in words(text)]
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def check_links(spark):
    texts = [prose(i % 12, 200) if i % 3 else edited(prose(i % 12, 200), i, 1 + i % 12) for i in range(60)] + odd_texts()[:7]
    got = near_duplicates.near_duplicates(documents(spark, texts), size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked_by_hand(texts, 4)


def test_near_duplicates_equal_all_pairs(spark):
    check_links(spark)


def test_large_groups_are_dealt_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 500)
    monkeypatch.setattr(near_duplicates, "NODE", 4)
    check_links(spark)


def test_blocks_of_pages_with_one_template_stay_small(spark, monkeypatch):
    most, seen, confirmed = 4000, [], near_duplicates.confirmed_links

    def spied(docs, members, size, percent):
        blocks = members.select("cluster", F.explode("blocks").alias("block"))
        seen.append(blocks.groupBy("cluster", "block").count().agg(F.max("count")).first()[0])
        return confirmed(docs, members, size, percent)

    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", most)
    monkeypatch.setattr(near_duplicates, "confirmed_links", spied)
    texts = [f"{prose(500, 160)} {prose(600 + i, 40)}" for i in range(100)]
    texts[99] = edited(texts[3], 1, 2)
    got = near_duplicates.near_duplicates(documents(spark, texts), size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked_by_hand(texts, 4)
    assert len(seen) == 2 and max(seen) * 197 < 2 * most


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_passage_stays_once(spark):
    passage = prose(100, 60)
    texts = [f"{prose(i, 40)} {passage} {prose(50 + i, 40)}" for i in range(3)] + [prose(9, 100), *odd_texts()]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[3].text == texts[3]
    for i in (1, 2):
        assert got[i].n_removed > 0 and passage[-100:] not in got[i].text and got[i].text.startswith(prose(i, 30))
    assert got[4].text == ""
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeats_without_punctuation_or_spaces():
    # Random words and characters, made up for the test.
    plain = lambda seed, n: prose(seed, n).replace(".", "")
    chinese = lambda seed, n: "".join(random.Random(seed).choices([chr(c) for c in range(0x4E00, 0x5600)], k=n))
    for make, n, space in ((plain, 50, " "), (chinese, 100, "")):
        for i in range(100):
            passage = make(i, n)
            first, second = (space.join([make(1000 + i + j, 30 + i % 17), passage, make(2000 + i + j, 40)]) for j in (0, 500))
            text, _, removed = repeated_passages.without_repeats(second, repeated_passages.runs(first)[-1])
            middle = passage[len(passage) * 2 // 5 : len(passage) * 3 // 5]
            assert removed and middle not in text
            assert text.startswith(second[:60] if space else second[:20]) and text.endswith(second[-60:] if space else second[-20:])


def test_compression_scores_on_unseen_texts(spark):
    junk = lambda i: " ".join(w + random.Random(i).choice(["$$", "##"]) for w in prose(i, 120).split())
    model = compression_quality.fit([(prose(i, 120).encode(), 1) for i in range(150)] + [(junk(i).encode(), 0) for i in range(150)])
    texts = [prose(1000 + i, 120) for i in range(20)] + [junk(1000 + i) for i in range(20)] + odd_texts()
    got = {r.doc_id: r for r in compression_quality.score_quality(documents(spark, texts), model).collect()}
    assert sum(got[i].predicted == (i < 20) for i in range(40)) >= 38
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got.values())


def test_compression_scores_do_not_depend_on_length():
    junk = lambda i: " ".join(w + "$$" for w in prose(i, 120).split())
    good, bad = ([make(i).encode() for i in range(150)] for make in (lambda i: prose(i, 120), junk))
    measure = compression_quality.Compressors(*compression_quality.fit([(t, 1) for t in good] + [(t, 0) for t in bad])[:2])
    for make, sign in ((lambda i: prose(i, 2000), 1), (lambda i: junk(i) * 17, -1)):
        short, long = (sign * measure(" ".join(make(1000 + i) for i in range(n)).encode()) for n in (1, 40))
        assert short > 0 and 0.8 < long / short < 1.25


def test_language_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 50)
    texts = [prose(i, 80) for i in range(60)] + odd_texts()[:6]
    rows = language_model.language_scores(documents(spark, texts), F.col("doc_id") % 5 == 2).collect()
    own = {i: [*[w.lower() for w in words(t)], None] for i, t in enumerate(texts)}
    counts = Counter(w for i, found in own.items() if i % 5 != 2 for w in found)
    every = sum(counts.values()) + len(counts) + 1
    for r in rows:
        found = own[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(w in counts for w in found), sum(counts.values()))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / every) for w in found), rel_tol=1e-9)
        assert r.score < 0
    assert language_model.language_scores(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0


def test_quality_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = compression_quality.score_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "score", "predicted"] and got.count() == 0


def test_documents_of_a_large_node_all_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE", 4)
    depth, rows = near_duplicates.DEPTH, []
    for doc in range(24):  # doc and doc + 12 are alike, and meet in the first tree only
        path = [0] * depth
        for tree in range(1, near_duplicates.TREES):
            path += [1000 * tree + doc, *[-1000 * tree - doc % 12] * (depth - 1)]
        rows.append((doc, 10, path))
    reps = spark.createDataFrame(rows, "doc_id long, n_shingles long, minwise array<int>")
    links = {(r.root, r.doc_id) for r in near_duplicates.candidate_links(reps, 0.8).collect() if r.root != r.doc_id}
    assert links == {(doc, doc + 12) for doc in range(12)}
