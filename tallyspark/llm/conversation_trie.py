"""A prefix trie of conversations, grouped by blocks of turns before single turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyspark.llm.tables import WORD, stored, with_group_stats

#: Turns that are compared at once.
BLOCK = 4
#: Members of a node whose ids are joined in one step: those within a range of so many ids.
ID_RANGE = 1024


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its depth, the key of the prefix that it ends (node) and of the one before (up).

    A prefix's key combines one 128-bit hash of (depth, role, text) for each of its turns, so
    a running aggregate gives it and no task gathers a conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("said"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("tokens"),
    )
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "said")
    hashed = said.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "*", F.xxhash64("depth", "said").alias("a"), F.xxhash64("said", "depth").alias("b")
    )
    so_far = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, 0)
    key = lambda a, b: F.format_string("%016x%016x", a, b)
    return hashed.withColumns({f"all_{c}": F.bit_xor(c).over(so_far) for c in "ab"}).select(
        "conv_id",
        "depth",
        key(F.col("all_a"), F.col("all_b")).alias("node"),
        key(F.col("all_a").bitwiseXOR(F.col("a")), F.col("all_b").bitwiseXOR(F.col("b"))).alias("up"),
        "tokens",
    )


def trie_nodes(turns: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The nodes below the root, and where each conversation ends (conv_id, node).

    Conversations that agree up to the end of a block of turns are one class.  If all that reach
    a block go through it together, its turns are nodes as they are.  Only where classes
    diverge inside a block are they compared turn by turn, one row for each class.
    """
    turn = F.struct("depth", "node", "up", "tokens")
    blocks = stored(
        prefixes(turns)
        .groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", "block", "turns", F.get("turns", F.lit(0))["up"].alias("above"), F.element_at("turns", -1)["node"].alias("here")),
        "turn_blocks",
    )
    classes = stored(
        blocks.groupBy("above", "here").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns")
        ),
        "block_classes",
    )
    siblings = with_group_stats(
        classes, "above", "here", {"siblings": F.count("*")}, {"siblings": F.sum("siblings")}, having=F.col("siblings") > 1
    )
    single = siblings.select("n_convs", "conv_id", "siblings", F.inline("turns"))
    together = single.where("siblings is null").select("node", "up", "depth", "tokens", "n_convs", "conv_id")
    parted = (
        single.where("siblings is not null")
        .groupBy("node", "up", "depth", "tokens")
        .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    )
    return together.union(parted), blocks.groupBy("conv_id").agg(F.max_by("here", "block").alias("node"))


def member_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the ascending ids of the conversations that end at each node.

    Ids are joined within ranges, and the ranges are hashed one after another in constant memory.
    """
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    running.update(b",")
                else:
                    done += [(node, running.hexdigest())] if running else []
                    node, running = key, hashlib.sha256()
                running.update(ids.encode())
            yield rows(done)
        yield rows([(node, running.hexdigest())] if running else [])

    def rows(done: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])

    return ranges.repartition("node").sortWithinPartitions("node", "range").mapInArrow(digest, "node string, ends_sha256 string")


def whole_sums(chains: DataFrame) -> DataFrame:
    """``chains`` (conv_id, parent, leaves, saved) with the sums of all chains that hang from each added.

    Every round doubles how far down a sum reaches: a chain gives it to the chain so many
    steps above.  The number of rounds is the logarithm of the longest way to the root.
    """
    chains = stored(chains.withColumn("next", F.col("parent")), "chains")
    while not chains.where("next is not null").isEmpty():
        given = chains.where("next is not null").groupBy(F.col("next").alias("conv_id"))
        given = given.agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = chains.select(F.col("conv_id").alias("next"), F.col("next").alias("after"))
        plus = lambda c: (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
        joined = chains.join(given, "conv_id", "left").join(further, "next", "left")
        chains = stored(joined.select("conv_id", "parent", "at", plus("leaves"), plus("saved"), F.col("after").alias("next")), "chains")
    return chains.drop("next")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text) of the conversations.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``, nulls first, then
    by role and a hash of the text; null roles and texts count as empty; repeated rows are
    turns of their own.  ``conversations`` (conv_id) adds conversations without turns: they
    belong to the root alone.  Other columns are ignored.  No conversations give no rows.

    A node's ``conv_id`` is its smallest member, so the nodes with one conv_id form a chain down to that
    conversation's end, and the chains form a small tree of their own.  Sums over subtrees are
    first taken over whole chains and then along each, from its end.

    Returns conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes of the
    subtree), saved_tokens (words that sharing the subtree's turns saves), ends_sha256.
    """
    below, ends = trie_nodes(turns, block)
    every = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    root = format(0, "032x")
    ends = every.distinct().join(ends, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(root)).alias("node"))
    ends = stored(ends, "conversation_ends")
    top = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    top = top.select(F.lit(root).alias("node"), F.lit(None).cast("string"), F.lit(0).cast("long"), F.lit(0).cast("long"), "n_convs", "conv_id")
    nodes = stored(top.union(below).toDF("node", "up", "depth", "tokens", "n_convs", "conv_id"), "nodes")
    parents = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(parents, "up", "left").drop("up"), "nodes_with_parents")

    joins = nodes.where("parent_conv_id <> conv_id")
    counts = joins.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("joined"))
    upward = W.partitionBy("conv_id").orderBy(F.col("depth").desc())
    continued = (F.row_number().over(upward) > 1).cast("long")
    nodes = stored(
        nodes.join(counts, ["conv_id", "depth"], "left")
        .withColumn("n_children", continued + F.coalesce("joined", F.lit(0)))
        .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("tokens"))
        .drop("joined", "tokens"),
        "counted_nodes",
    )
    first = F.min(F.struct("depth", F.nullif("parent_conv_id", "conv_id").alias("parent")))
    chains = nodes.groupBy("conv_id").agg(first.alias("first"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    chains = whole_sums(chains.select("conv_id", "first.parent", (F.col("first.depth") - 1).alias("at"), "leaves", "saved"))
    hanging = chains.where("parent is not null").groupBy(F.col("parent").alias("conv_id"), F.col("at").alias("depth"))
    hanging = hanging.agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    below_here = upward.rowsBetween(W.unboundedPreceding, 0)
    total = lambda c: F.sum(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).over(below_here)
    return (
        nodes.join(hanging, ["conv_id", "depth"], "left")
        .select("*", total("leaves").alias("n_leaves"), total("saved").alias("saved_tokens"))
        .join(member_digests(ends), "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
