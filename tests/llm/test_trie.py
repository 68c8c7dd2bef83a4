import hashlib
import random

import pytest

from tallyspark.llm import conversation_trie
from tests.llm.docs import words

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def trie_by_hand(turns, ids):
    """Every prefix of every conversation in a dictionary."""
    told = {c: [] for c in ids}
    for c, n, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        told.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, said in sorted(told.items()):
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    rows = {}
    for path, own in members.items():
        under = [p for p in members if p[: len(path)] == path]
        children = [p for p in under if len(p) == len(path) + 1]
        leaves = [p for p in under if not any(q[: len(p)] == p and q != p for q in under)]
        saved = sum((len(members[p]) - 1) * len(words(p[-1][1])) for p in under if p)
        ends = ",".join(str(c) for c in own if len(told[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        rows[own[0], len(path)] = (parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return rows


def trie(spark, turns, ids, **options):
    table = spark.createDataFrame([(*t, "?", -1) for t in turns], SCHEMA).repartition(4)
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    rows = conversation_trie.prefix_trie(table, conversations, **options).collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows)
    return got


# Chat turns made up for the test.
@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_equals_all_prefixes(spark, block, monkeypatch):
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 7)
    pick = random.Random(block)
    turns = []
    for c in range(120):
        depth = pick.choice([1, 2, 3, 4, 5, 8, 12])
        turns += [(c, n, pick.choice(["user", "user", None]), pick.choice(["a b", "a  b c"][: 1 + n % 2])) for n in range(depth)]
    turns += [(200 + c, None if n == 0 else n, "user", "a b") for c in range(30) for n in range(9)]
    turns += [(300, 1, "", "x"), (301, 1, None, "x"), (302, 1, "x", None), (303, 1, "x", "")]
    ids = [500, 501, 3]
    assert trie(spark, turns, ids, block=block) == trie_by_hand(turns, ids)


def test_long_chains_hang_from_one_another(spark):
    # Conversation c follows conversation c - 1 for 3 * c turns, then goes its own way.
    turns = [(c, n, "user", f"{min(n // 3, c)} w") for c in range(12) for n in range(3 * c + 5)]
    assert trie(spark, turns, []) == trie_by_hand(turns, [])


def test_no_conversations(spark):
    assert trie(spark, [], []) == {}
    assert list(trie(spark, [], [7])) == [(7, 0)]
