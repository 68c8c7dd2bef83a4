"""Near duplicates: a set similarity join over chosen paths of minwise shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import slices, texts, words
from tallyspark.llm.components import components
from tallyspark.llm.tables import read_table, stored, with_group_stats
from tallyspark.operators.sizing import broadcast_if_small

#: Trees, and the shingles on a path in each.  Two documents at a similarity of 0.8 go all the
#: way together in some tree with a probability of 1 - (1 - 0.8 ** 6) ** 16 = 0.992.
TREES, DEPTH = 16, 6
MINWISE = TREES * DEPTH
#: Documents of a node that are compared with one another, and shingles in such a group.
NODE, GROUP_SHINGLES = 512, 4_000_000
#: Estimates this far below the threshold are still compared in full (4 standard deviations).
MARGIN = 0.175
#: Of a cluster dealt into blocks, one document in so many per block goes to all of them.
PIVOT_RATE = 16
BROADCAST_DOCUMENTS = 500_000
SLICE_BYTES = 4 << 20
P = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(values: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, sorted.

    Words are lower-cased in A-Z only.  A text with fewer than ``size`` words has its whole
    sequence as its only shingle, and one without words has none.
    """
    flat, starts = words(pc.ascii_lower(values))
    coded = flat.dictionary_encode()
    distinct = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)
    hashes = distinct[coded.indices.to_numpy()] if len(flat) else np.zeros(0, np.uint64)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(parts[0]), len(parts), np.uint64)
        for part in parts:
            total = (total ^ (total >> np.uint64(29))) * P + part
        return total ^ (total >> np.uint64(32))

    count = max(0, len(hashes) - size + 1)
    runs = joined([hashes[i : i + count] for i in range(size)]) if count else hashes[:0]
    for start, stop in zip(starts[:-1], starts[1:]):
        if stop - start >= size:
            yield np.unique(runs[start : stop - size + 1])
        elif stop > start:
            yield joined([hashes[i : i + 1] for i in range(start, stop)])
        else:
            yield hashes[:0]


def minwise(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each random order (a factor) of all shingles, the first one in the set."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None]
        least = np.minimum(least, ((part ^ (part >> np.uint64(31))) * factors).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of shingles, digest of the whole set, minwise shingles."""
    factors = np.random.default_rng(7).integers(0, 1 << 63, MINWISE, np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = texts(batch)
            for start, stop in slices(values, SLICE_BYTES):
                sets = list(shingle_sets(values.slice(start, stop - start), size))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, stop - start),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                        pa.array([minwise(s, factors) for s in sets], pa.list_(pa.int32())),
                    ],
                    ["doc_id", "n_shingles", "content", "minwise"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, content binary, minwise array<int>"
    )


def by_group(
    rows: DataFrame, keys: list[str], handle: Callable[[pd.DataFrame], list[tuple[int, int]]]
) -> DataFrame:
    """Links (doc_id, root) that ``handle`` finds in each group; groups must have a bounded size."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, found = None, []
        for batch in batches:
            table = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            group = table[keys].ne(table[keys].shift()).any(axis=1).to_numpy().nonzero()[0]
            for start, stop in zip(group[:-1], group[1:]):
                found += handle(table.iloc[start:stop])
            rest = table.iloc[group[-1] :] if len(group) else None
            yield pd.DataFrame(found, columns=["doc_id", "root"], dtype="int64")
            found = []
        if rest is not None:
            yield pd.DataFrame(handle(rest), columns=["doc_id", "root"], dtype="int64")

    return rows.repartition(*keys).sortWithinPartitions(*keys, "doc_id").mapInPandas(run, "doc_id long, root long")


def grown(ids: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links each id, given in ascending order, to the first of its component; ``alike`` compares one row with many.

    Every row is compared with all rows not yet reached, so the components are those of all pairs.
    """
    left, links = np.arange(len(ids)), []
    while len(left):
        first, waiting, left = left[0], [left[0]], left[1:]
        while waiting and len(left):
            hit = alike(waiting.pop(), left)
            links += [(int(i), int(ids[first])) for i in ids[left[hit]]]
            waiting += left[hit].tolist()
            left = left[~hit]
    return links


def candidate_links(reps: DataFrame, similarity: float) -> DataFrame:
    """Links between documents whose minwise shingles agree nearly as often as ``similarity`` asks.

    In each tree a document follows the path of its own minwise shingles.  A node of up to
    ``NODE`` documents is compared exhaustively, a larger one is split by the next shingle.
    Nodes that are still larger at the end of the path mostly hold copies of one text: they are
    dealt into blocks, each with the node's first document.  Those that are not linked with the
    node's largest component afterwards meet all others of the node.
    """
    tokens = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.struct(t.alias("tree"), F.slice("minwise", t * DEPTH + 1, DEPTH).alias("path")),
    )
    rows = reps.select("doc_id", F.explode(tokens).alias("way")).select(
        "doc_id", "way.path", F.xxhash64("way.tree").alias("node")
    )
    leaves, large = [], None
    for level in range(DEPTH):
        split = rows.select("doc_id", "path", F.xxhash64("node", F.get("path", F.lit(level))).alias("node"))
        counted = stored(
            with_group_stats(
                split,
                "node",
                "doc_id",
                {"n": F.count("*"), "first": F.min("doc_id")},
                {"n": F.sum("n"), "first": F.min("first")},
                having=F.col("n") > 1,
            ).where("n is not null"),
            "nodes",
        )
        leaves.append(counted.where(F.col("n") <= NODE).select("node", F.lit(0).alias("block"), "doc_id"))
        rows = counted.where(F.col("n") > NODE)
        if rows.isEmpty():
            break
    else:
        large = rows.select("doc_id", F.col("node").alias("cluster"), F.lit(1).alias("n_shingles"))
        blocks = F.ceil(F.col("n") / NODE).cast("int")
        dealt = F.pmod(F.xxhash64("doc_id", "node"), blocks).cast("int")
        leaves.append(rows.select("node", dealt.alias("block"), "doc_id"))
        firsts = rows.where("doc_id = first").select("node", F.explode(F.sequence(F.lit(0), blocks - 1)), "doc_id")
        leaves.append(firsts.toDF("node", "block", "doc_id"))
    members = leaves[0]
    for more in leaves[1:]:
        members = members.union(more)

    least = int(np.ceil((similarity - MARGIN) * MINWISE))

    def compare(node: pd.DataFrame) -> list[tuple[int, int]]:
        seen = np.stack(node["minwise"].to_numpy())
        return grown(node["doc_id"].to_numpy(), lambda i, left: (seen[left] == seen[i]).sum(axis=1) >= least)

    def compared(members: DataFrame) -> DataFrame:
        return by_group(members.join(reps.select("doc_id", "minwise"), "doc_id"), ["node", "block"], compare).distinct()

    if large is None:
        return compared(members)
    links = stored(compared(members), "candidates")
    rooted = large.join(components(links), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    rest = meetings(rooted, NODE).select(F.col("cluster").alias("node"), F.explode("blocks").alias("block"), "doc_id")
    return links.union(compared(rest)).distinct()


def confirmed_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links of documents whose full shingle sets reach ``percent`` of their union.

    ``members`` (doc_id, cluster, blocks: array<int>) says which documents meet.
    """
    wanted = broadcast_if_small(members, BROADCAST_DOCUMENTS)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = texts(batch)
            for start, stop in slices(values, SLICE_BYTES):
                sets = [s.tobytes() for s in shingle_sets(values.slice(start, stop - start), size)]
                rest = [batch.column(c).slice(start, stop - start) for c in ("doc_id", "cluster", "blocks")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(sets, pa.binary())], ["doc_id", "cluster", "blocks", "shingles"])

    def compare(group: pd.DataFrame) -> list[tuple[int, int]]:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.split(codes, np.cumsum(sizes)[:-1])
        marked = np.zeros(codes.max() + 1, bool)
        # Sets that reach the threshold share one of their rarest shingles, so many taken from each.
        often, most = np.bincount(codes), sizes + 1 + (-percent * sizes) // 100
        rare = [o[np.argsort(often[o], kind="stable")[:n]] for o, n in zip(own, most)]
        flat = np.concatenate(rare)
        holders = np.repeat(np.arange(len(sets)), most)[np.argsort(flat, kind="stable")]
        ends = np.r_[0, np.cumsum(np.bincount(flat, minlength=len(marked)))]
        sharing = np.zeros(len(sets), bool)

        def alike(i: int, left: np.ndarray) -> np.ndarray:
            marked[own[i]] = True
            near = left[100 * np.minimum(sizes[left], sizes[i]) >= percent * np.maximum(sizes[left], sizes[i])]
            if (ends[rare[i] + 1] - ends[rare[i]]).sum() < sizes[near].sum():
                for code in rare[i]:
                    sharing[holders[ends[code] : ends[code + 1]]] = True
                near = near[sharing[near]]
                sharing[:] = False
            common = np.array([np.count_nonzero(marked[own[j]]) for j in near], np.int64)
            marked[own[i]] = False
            linked = near[100 * common >= percent * (sizes[near] + sizes[i] - common)]
            return np.isin(left, linked, assume_unique=True)

        return grown(group["doc_id"].to_numpy(), alike)

    sets = (
        docs.select("doc_id", "text")
        .join(wanted, "doc_id")
        .mapInArrow(collect, "doc_id long, cluster long, blocks array<int>, shingles binary")
        .select("doc_id", "cluster", F.explode("blocks").alias("block"), "shingles")
    )
    return by_group(sets, ["cluster", "block"], compare)


def meetings(rooted: DataFrame, most: int) -> DataFrame:
    """Blocks (doc_id, cluster, blocks) in which all pairs of a cluster meet that may still link components.

    ``rooted`` (doc_id, cluster, n_shingles, root) has the components found so far.  Documents
    of a cluster's largest one need not meet each other.  They and all others are dealt into
    parts of half a group (``most`` shingles), and every block holds two parts, one of them at least of others.
    """
    main = rooted.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", "count").alias("main"))
    rows = rooted.join(main, "cluster").withColumn("other", F.col("root") != F.col("main"))
    parts = lambda of: F.ceil(2 * F.sum(F.when(of, F.col("n_shingles")).otherwise(0)) / most).cast("int")
    counted = rows.groupBy("cluster").agg(parts(~F.col("other")).alias("inner"), parts(F.col("other")).alias("outer"))
    deal = lambda n: F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.col(n)).cast("int")
    every = F.col("inner") + F.col("outer")
    return (
        rows.join(counted.where("outer > 0"), "cluster")
        .withColumn("part", F.when(F.col("other"), F.col("inner") + deal("outer")).otherwise(deal("inner")))
        .withColumn("partners", F.sequence(F.when(F.col("other"), F.lit(0)).otherwise(F.col("inner")), every - 1))
        .withColumn("partners", F.array_remove("partners", F.col("part")))
        .select(
            "doc_id",
            "cluster",
            F.transform("partners", lambda p: F.least("part", p) * every + F.greatest("part", p)).alias("blocks"),
        )
    )


def confirmed_components(docs: DataFrame, reps: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, root) of documents joined by links that hold on their full shingle sets.

    ``reps`` (doc_id, n_shingles) are the documents that take part; candidate ``links`` (doc_id, root)
    need not be complete: all documents that they connect are compared with one another.
    """
    clusters = components(links)
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF("doc_id", "cluster")
    sized = with_group_stats(
        clusters.join(reps.select("doc_id", "n_shingles"), "doc_id"),
        "cluster",
        "doc_id",
        {"total": F.sum("n_shingles")},
        {"total": F.sum("total")},
    )
    parts = F.ceil(F.col("total") / GROUP_SHINGLES).cast("int")
    sized = stored(
        sized.select("doc_id", "cluster", "n_shingles", parts.alias("parts"), F.pmod(F.xxhash64("doc_id"), parts).cast("int").alias("block")),
        "clusters",
    )
    large = sized.where("parts > 1")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    if large.isEmpty():
        links = confirmed_links(docs, sized.select("doc_id", "cluster", F.array("block").alias("blocks")), size, percent)
        return components(links)
    pivot = F.pmod(F.xxhash64(F.lit(2), "doc_id"), F.col("parts") * PIVOT_RATE) == 0
    blocks = F.when((F.col("parts") > 1) & pivot, everywhere).otherwise(F.array("block"))
    links = stored(confirmed_links(docs, sized.select("doc_id", "cluster", blocks.alias("blocks")), size, percent), "confirmed")
    found = components(links)
    rooted = large.join(found, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    return components(links.union(confirmed_links(docs, meetings(rooted, GROUP_SHINGLES), size, percent)))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose ``size``-word shingle sets reach ``percent`` of their union.

    Documents with equal sets are one class and only its smallest doc_id is compared.
    Candidates come from ``candidate_links``; a pair at the threshold shares a node of some
    tree with a probability over 0.99, and copies of copies are also found through each
    other.  Every cluster of candidates is then compared on full sets.  A cluster too large
    for one task is dealt into blocks that share some members.  Those that are not linked
    with the cluster's largest component afterwards meet all others, two parts of the
    cluster in a task, so no task grows with the cluster.

    Null texts, empty texts and texts without words have no shingles and are linked with
    nothing.  Repeated rows fall into the same component.  Other columns are ignored.  An
    empty table gives an empty result.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable), kept.
    """
    sketched = stored(sketches(docs, size), "sketches")
    classes = stored(
        with_group_stats(
            sketched.where("n_shingles > 0").select("doc_id", "content", "n_shingles"),
            "content",
            "doc_id",
            {"same": F.min("doc_id")},
            {"same": F.min("same")},
        ).select("doc_id", "n_shingles", "same"),
        "classes",
    )
    reps = sketched.join(classes.where("doc_id = same").select("doc_id").distinct(), "doc_id", "left_semi")
    reps = stored(reps.select("doc_id", "n_shingles", "minwise"), "representatives")

    found = confirmed_components(docs, reps, candidate_links(reps, percent / 100), size, percent)

    component = F.coalesce("root", "same", "doc_id")
    return (
        sketched.select("doc_id", "n_shingles")
        .distinct()
        .join(classes.select("doc_id", "same").distinct(), "doc_id", "left")
        .join(found.select(F.col("doc_id").alias("same"), "root"), "same", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each component."""
    dropped = stored(near_duplicates(docs, **options).where("not kept").select("doc_id"), "near_copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents, on four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=4)
