import hashlib
import math
import random

import pytest

from tallyspark.llm import centroid_clustering as clustering

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, vector int"


def clusters_by_hand(rows, k, rounds, dimensions):
    """Every vector compared with every centroid in every round."""
    kept = {}
    for i, x in rows:
        if x is not None and len(x) == dimensions and all(v is not None and math.isfinite(v) for v in x):
            kept[i] = [math.floor(64 * v) for v in x]
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]
    apart = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    nearest = lambda x: min(range(len(centroids)), key=lambda c: (apart(x, centroids[c]), c))
    for _ in range(rounds):
        own = {i: nearest(x) for i, x in kept.items()}
        for c in set(own.values()):
            members = [kept[i] for i in own if own[i] == c]
            centroids[c] = [sum(v) // len(members) for v in zip(*members)]
    return {i: (c := nearest(x), apart(x, centroids[c]), ",".join(map(str, centroids[c]))) for i, x in kept.items()}


@pytest.mark.parametrize("rounds, spread", [(3, 0.05), (8, 0.4), (0, 0.4)])
def test_clusters_equal_full_comparison(spark, rounds, spread):
    pick = random.Random(rounds)
    middles = [[pick.uniform(-1, 1) for _ in range(8)] for _ in range(5)]
    # Values on a coarse grid (exact as floats) give ties and equal vectors.
    near = lambda m: [round((v + pick.gauss(0, spread)) * 16) / 16 for v in m]
    rows = [(i, near(pick.choice(middles))) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]
    odd = [None, [], [1.0] * 7, [1.0] * 9, [None] + [1.0] * 7, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7]
    rows += [(2000 + i, x) for i, x in enumerate(odd)]
    table = spark.createDataFrame([(i, x, 0, "?", 1) for i, x in rows], SCHEMA).repartition(5)
    vectors = clustering.whole_vectors(table, dimensions=8)
    got = clustering.centroid_clusters(vectors, clustering.chosen_starts(vectors, k=6), rounds).collect()
    want = clusters_by_hand(rows, 6, rounds, 8)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == {
        i: (c, d, hashlib.sha256(text.encode()).hexdigest()) for i, (c, d, text) in want.items()
    }
    for r in got:
        assert r.inertia == sum(d for _, d, _ in want.values())
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_unmoved_vectors_are_not_compared_again(spark, monkeypatch):
    compared, assigned = [], clustering.assigned

    def counted(due, centroids, clock):
        compared.append(due.count())
        return assigned(due, centroids, clock)

    monkeypatch.setattr(clustering, "assigned", counted)
    pick = random.Random(4)
    rows = [(i, [pick.gauss(4 * (i % 4 == d), 0.1) for d in range(4)], 0, "?", 1) for i in range(400)]
    vectors = clustering.whole_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=4)
    starts = [[256 * (c == d) for d in range(4)] for c in range(4)]
    clustering.centroid_clusters(vectors, clustering.np.array(starts), 4).collect()
    assert compared == [400, 0, 0, 0, 0]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [2.0, 1e30], 0, "?", 1), (1, [2.0, 1e30], 0, "?", 1)], SCHEMA)
    vectors = clustering.whole_vectors(table, dimensions=2)
    got = clustering.centroid_clusters(vectors, clustering.chosen_starts(vectors)).collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in got] == [(1, 0, 0)] * 2
    assert clustering.centroid_clusters(vectors.limit(0), clustering.chosen_starts(vectors.limit(0))).count() == 0
