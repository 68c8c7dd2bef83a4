"""Exact k-means clustering that looks again only at vectors whose bounds have expired."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_table, stored

CLUSTERS, ROUNDS = 16, 3
#: Components of a vector, and the factor by which they are scaled before they are rounded down.
DIMENSIONS, SCALE = 64, 64
#: Scaled components are held within this bound, so that squared distances fit into 64 bits.
LIMIT = 1 << 27
#: Share of a distance by which floating-point bounds are tightened.
SLACK = 1e-9


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with integer components floor(scale * x), held within ``LIMIT``.

    Vectors of another length, and those with a null or non-finite component, are left out.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rounded = F.transform(
        "embedding",
        lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LIMIT))), F.lit(float(LIMIT)))).cast("int"),
    )
    return embeddings.where((F.size("embedding") == dimensions) & whole).select("vec_id", rounded.alias("vector"))


def chosen_starts(vectors: DataFrame, k: int = CLUSTERS, seed: int = 1) -> np.ndarray:
    """The ``k`` vectors whose ids hash lowest, in that order; fewer if there are fewer."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(key.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def assigned(due: DataFrame, centroids: np.ndarray, clock: np.ndarray) -> DataFrame:
    """Every vector of ``due`` compared with all centroids.

    Returns vec_id, vector, was (its cluster before), cluster, and when that expires: the gap between
    its distances to the second nearest and the nearest centroid, on the clock of its cluster.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = (centroids * centroids).sum(axis=1)
        for batch in batches:
            x = matrix(batch, centroids.shape[1])
            apart = (x * x).sum(axis=1)[:, None] - 2 * (x @ centroids.T) + squares
            every, nearest = np.arange(len(x)), apart.argmin(axis=1)
            far = np.sqrt(apart.astype(float))
            upper = far[every, nearest]
            far[every, nearest] = np.inf
            lower = far.min(axis=1) if len(x) else upper
            expires = clock[nearest] + (lower * (1 - SLACK) - upper * (1 + SLACK))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "vector", "was")), pa.array(nearest, pa.int32()), pa.array(expires)],
                ["vec_id", "vector", "was", "cluster", "expires"],
            )

    return due.select("vec_id", "vector", "was").mapInArrow(
        compare, "vec_id long, vector array<int>, was int, cluster int, expires double"
    )


def on_clocks(clock: np.ndarray, after: bool) -> Column:
    """Whether a vector expires after its cluster's clock, or by then; Parquet scans skip by it."""
    sign = ">" if after else "<="
    return F.expr(" OR ".join(f"(cluster = {c} AND expires {sign} {float(t)!r}D)" for c, t in enumerate(clock)))


def union_all(parts: list[DataFrame]) -> DataFrame:
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.union(more)
    return rows


def change_of_sums(part: DataFrame, k: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """What the vectors of ``part`` that changed their cluster add to each cluster's count and sums."""
    moves = F.array(
        F.struct(F.col("cluster").alias("c"), F.lit(1).alias("sign")), F.struct(F.col("was").alias("c"), F.lit(-1).alias("sign"))
    )
    moved = part.where("cluster <> was").select("vector", F.explode(moves).alias("move")).where("move.c >= 0")
    sums = [F.sum(F.get("vector", F.lit(i)).cast("long") * F.col("move.sign")).alias(f"s{i}") for i in range(dimensions)]
    counts, totals = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
    for row in moved.groupBy("move.c").agg(F.sum("move.sign"), *sums).collect():
        counts[row[0]], totals[row[0]] = row[1], row[2:]
    return counts, totals


def drifts(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """By how much the gaps of each cluster may shrink: its own move and the longest of the others."""
    moved = np.sqrt(((new - old) ** 2).sum(axis=1).astype(float))
    others = [np.delete(moved, c).max(initial=0.0) for c in range(len(moved))]
    return (moved + others) * (1 + SLACK)


def centroid_clusters(vectors: DataFrame, starts: np.ndarray, rounds: int = ROUNDS) -> DataFrame:
    """Clusters of integer vectors (vec_id, vector) after ``rounds`` rounds of k-means from ``starts``.

    A round gives every vector the nearest centroid (ties: the smaller number) and moves each
    centroid to floor(sum / count) of its vectors; a centroid without vectors stays.  At the
    end vectors are assigned once more.

    Each cluster keeps a heap of its vectors, ordered by the gap between the distances to their
    second nearest and nearest centroid.  Instead of shrinking all gaps when centroids move,
    the cluster's clock advances by the drift, and a gap is entered as the time at which the
    clock uses it up.  A round pops the vectors whose time has come, compares only those with
    all centroids, and pushes them again.  The heaps are stored as runs sorted by cluster and
    time, one for each round, and never rewritten: an entry has been popped if its time lies before
    the clock, so scans filter by it.  Sums change by the vectors that moved.

    Only centroids, their counts and sums reach the driver.  Results are exact: vectors with equal
    distances have no gap and are compared in every round.  Repeated rows count as vectors of
    their own.  No vectors, or no starts, give an empty result.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.
    """
    spark = vectors.sparkSession
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(starts):
        empty = spark.createDataFrame([], f"vec_id long, distance long, {schema}")
        return empty.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    centroids, (k, dimensions) = starts, starts.shape
    counts, totals = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
    clock = np.zeros(k)
    due, runs = vectors.withColumn("was", F.lit(-1)), []
    for turn in range(rounds + 1):
        run = assigned(due, centroids, clock).sortWithinPartitions("cluster", "expires")
        runs.append(stored(run, "cluster_heaps"))
        if turn == rounds:
            break
        more, sums = change_of_sums(runs[-1], k, dimensions)
        counts, totals = counts + more, totals + sums
        moved = np.where(counts[:, None] > 0, totals // np.maximum(counts, 1)[:, None], centroids)
        before, clock = clock, clock + drifts(centroids, moved)
        centroids = moved
        popped = [run.where(on_clocks(clock, after=False)) for run in runs]
        popped[:-1] = [run.where(on_clocks(before, after=True)) for run in popped[:-1]]
        due = union_all(popped).select("vec_id", "vector", F.col("cluster").alias("was"))

    left = union_all([*(run.where(on_clocks(clock, after=True)) for run in runs[:-1]), runs[-1]])
    nearest = stored(measured(left, centroids), "clusters")
    inertia = {r["cluster"]: r["total"] for r in nearest.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    return nearest.join(F.broadcast(spark.createDataFrame(facts, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def measured(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and the squared distance to that cluster's centroid."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = matrix(batch, centroids.shape[1]) - centroids[batch.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("cluster"), pa.array((apart * apart).sum(axis=1))],
                ["vec_id", "cluster", "distance"],
            )

    return rows.select("vec_id", "vector", "cluster").mapInArrow(measure, "vec_id long, cluster int, distance long")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings with 64 finite components."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return centroid_clusters(vectors, chosen_starts(vectors))
