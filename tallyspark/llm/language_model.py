"""Language-model scores: a hashed maximum-entropy model with a class-factored softmax."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import slices, texts, words
from tallyspark.llm.tables import read_table, stored

#: Classes of frequent words in a small corpus; a large one has more.
LEAST_CLASSES = 32
#: Rows of weights to which features are hashed, for each word that has a probability of its own.
ROWS_PER_WORD = 8
#: Changes of the model that one task adds up.
SUMMED = 64
#: Passes over parts of the corpus; tokens per gradient step; its size.
ROUNDS, STEP_TOKENS, RATE = 2, 8192, 0.15
#: Word counts that every task holds; the others are joined.
HEAD_WORDS = 1_000_000
SLICE_BYTES = 4 << 20
END = np.uint64(0x5851F42D4C957F2D)
MIX = np.uint64(0x9E3779B97F4A7C15)


class Counts(NamedTuple):
    """Counts of the training words: the frequent ones here (sorted by hash), all in ``table``."""

    table: DataFrame
    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int


def tokens(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words of the texts, an end after each text, and where each text starts."""
    flat, starts = words(pc.ascii_lower(values))
    coded = flat.dictionary_encode()
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)
    found = hashes[coded.indices.to_numpy()] if len(flat) else np.zeros(0, np.uint64)
    return np.insert(found, starts[1:], END), starts + np.arange(len(starts))


def token_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        values = texts(batch)
        for start, stop in slices(values, SLICE_BYTES):
            yield batch.slice(start, stop - start), *tokens(values.slice(start, stop - start))


def count_words(docs: DataFrame) -> Counts:
    """Counts every token of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, _ in token_slices(batches):
            distinct, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["word", "n"])

    table = stored(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    total, types = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The head holds all words that occur as often as its rarest: no tie is cut.
    step = F.floor(F.log2("n") * 8)
    sizes = sorted(table.groupBy(step.alias("step")).count().collect(), reverse=True)
    fits = np.cumsum([r["count"] for r in sizes]) <= HEAD_WORDS
    least = min((r["step"] for r, fit in zip(sizes, fits) if fit), default=1 << 30)
    head = table.where(step >= least).toArrow()
    keys = head["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Counts(table, keys[order], head["n"].to_numpy()[order], total, types)


def sum_runs(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the runs of rows that begin at ``first``; the rows have an even width.

    Two neighbouring numbers are added as one complex number, which takes half the time.
    """
    return np.add.reduceat(values.view(np.complex64), first, axis=0).view(np.float32)


class Model:
    """Weights of the class of the next word, and of the word within its class.

    The model grows with the corpus: of V distinct words the sqrt(V) most frequent, and 1,024
    at least, have a probability of their own, in as many classes as each has members; all others are one class.

    Features are the last word, the last two together, and skips to the second last and to the
    third last alone.  Each is hashed to a row of weights.
    """

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, total: int, types: int):
        self.size = size = max(LEAST_CLASSES, int(np.ceil(types**0.25)))
        self.hashed = 1 << int(np.ceil(np.log2(ROWS_PER_WORD * size * size)))
        best = np.lexsort((frequent, -counts))[: size * size]
        self.order = np.argsort(frequent[best])
        self.known = frequent[best][self.order]
        share = np.zeros(size * size)
        share[: len(best)] = counts[best]
        share = share.reshape(size, size)
        # The first rows are biases, which start at the words' own frequencies.
        self.classes = np.zeros((self.hashed + 1, size + 1), np.float32)
        self.members = np.zeros((self.hashed + size, size), np.float32)
        self.classes[0] = np.log(np.r_[max(total - share.sum(), 0), share.sum(axis=1)] + 0.5)
        self.members[:size] = np.log(share + 1e-3)

    def targets(self, found: np.ndarray) -> np.ndarray:
        """Rank of each token among the frequent words, or -1."""
        at = np.minimum(np.searchsorted(self.known, found), max(0, len(self.known) - 1))
        return np.where(self.known[at] == found, self.order[at], -1) if len(self.known) else np.full(len(found), -1)

    @staticmethod
    def features(found: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """Hashed context of every token; nothing before the start of a text counts."""
        place = np.arange(len(found)) - np.repeat(starts[:-1], np.diff(starts))
        back = [np.where(place >= k, np.r_[np.zeros(k, np.uint64), found][: len(found)], np.uint64(k)) for k in (1, 2, 3)]
        both = back[0] * MIX + back[1]
        return [(f ^ (f >> np.uint64(29))) * MIX + np.uint64(i) for i, f in enumerate([*back, both])]

    def rows(self, features: list[np.ndarray], biases: int, own: np.ndarray | int) -> list[np.ndarray]:
        """Rows of weights: the bias, and one for each feature joined with ``own``."""
        key = np.asarray(own, np.uint64) * MIX
        hashed = [((f ^ key) * MIX >> np.uint64(40)).astype(np.int64) % self.hashed + biases for f in features]
        return [np.broadcast_to(np.asarray(own, np.int64), hashed[0].shape), *hashed]

    @staticmethod
    def softmax(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
        scores = np.take(weights, rows[0], axis=0)
        for row in rows[1:]:
            scores += np.take(weights, row, axis=0)
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def parts(self, found: np.ndarray, starts: np.ndarray) -> Iterator[tuple[slice, np.ndarray, list, list]]:
        """Steps of tokens with their ranks and the rows of both layers; the second covers frequent words alone."""
        features, target = self.features(found, starts), self.targets(found)
        for at in range(0, len(found), STEP_TOKENS):
            here = slice(at, at + STEP_TOKENS)
            rank, some = target[here], [f[here] for f in features]
            inner = [f[rank >= 0] for f in some]
            yield here, rank, self.rows(some, 1, 0), self.rows(inner, self.size, rank[rank >= 0] // self.size)

    def log_probabilities(self, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 of each token's probability; for a rare word that of the class of rare words."""
        out = np.zeros(len(found))
        for here, rank, outer, inner in self.parts(found, starts):
            p = self.softmax(self.classes, outer)[np.arange(len(rank)), rank // self.size + 1].astype(float)
            frequent = rank[rank >= 0]
            p[rank >= 0] *= self.softmax(self.members, inner)[np.arange(len(frequent)), frequent % self.size]
            out[here] = np.log10(np.maximum(p, 1e-30))
        return out

    def learn(self, found: np.ndarray, starts: np.ndarray, seen: list[np.ndarray]) -> None:
        """Gradient steps over the tokens; ``seen`` holds the squared gradients so far."""
        for _, rank, outer, inner in self.parts(found, starts):
            frequent = rank[rank >= 0]
            for weights, squares, rows, target in (
                (self.classes, seen[0], outer, rank // self.size + 1),
                (self.members, seen[1], inner, frequent % self.size),
            ):
                if not len(target):
                    continue
                width = weights.shape[1]
                gradient = np.zeros((len(target), width + width % 2), np.float32)
                np.negative(self.softmax(weights, rows), out=gradient[:, :width])
                gradient[np.arange(len(target)), target] += 1
                narrow = np.uint16 if len(weights) <= 1 << 16 else np.uint32
                for row in rows:
                    # The bias that all tokens share needs no sorting.
                    if row.strides == (0,):
                        total, at = gradient.sum(axis=0, keepdims=True), row[:1]
                    else:
                        order = np.argsort(row.astype(narrow), kind="stable")
                        ranked = row[order]
                        first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
                        total, at = sum_runs(np.take(gradient, order, axis=0), first), ranked[first]
                    total = total[:, :width]
                    square = np.take(squares, at, axis=0) + total * total
                    squares[at] = square
                    weights[at] += RATE * total / np.sqrt(square + 1)


def summed(changes: DataFrame) -> dict[int, np.ndarray]:
    """Sum of the tasks' changes (task, part, values), added up in groups of tasks until one is left."""

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sum([np.frombuffer(v, np.float32) for v in rows["values"]], axis=0, dtype=np.float32)
        return pd.DataFrame({"task": [rows["task"].iloc[0] // SUMMED], "part": [rows["part"].iloc[0]], "values": [values.tobytes()]})

    schema = "task long, part int, values binary"
    tasks = changes.rdd.getNumPartitions()
    while tasks > SUMMED:
        changes = changes.groupBy("part", F.floor(F.col("task") / SUMMED)).applyInPandas(lambda _, rows: total(rows), schema)
        tasks //= SUMMED
    done = changes.groupBy("part").applyInPandas(lambda _, rows: total(rows), schema)
    return {r.part: np.frombuffer(r["values"], np.float32) for r in done.collect()}


def train(docs: DataFrame, counts: Counts) -> Model:
    """Fits the model on all of ``docs`` (doc_id, text).

    In every round each task takes gradient steps over its share of one part of the corpus.
    The changes, weighted by tokens, are summed on the cluster.  The model grows more slowly
    than the vocabulary: about 200 MB for a billion distinct words.
    """
    model = Model(counts.words, counts.counts, counts.tokens, counts.types)
    context = docs.sparkSession.sparkContext
    for turn in range(ROUNDS):
        start = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            before, task, n = start.value, TaskContext.get().partitionId(), 0
            own = Model.__new__(Model)
            own.__dict__ = before.__dict__ | {"classes": before.classes.copy(), "members": before.members.copy()}
            seen = [np.zeros_like(own.classes), np.zeros_like(own.members)]
            for _, found, starts in token_slices(batches):
                own.learn(found, starts, seen)
                n += len(found)
            changes = [(own.classes - before.classes) * n, (own.members - before.members) * n, np.array([n], np.float32)]
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task] * 3), pa.array(range(3), pa.int32()), pa.array([c.tobytes() for c in changes])],
                    ["task", "part", "values"],
                )

        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        change = summed(part.mapInArrow(learn, "task long, part int, values binary"))
        if change:
            model.classes += change[0].reshape(model.classes.shape) / change[2][0]
            model.members += change[1].reshape(model.members.shape) / change[2][0]
    return model


def language_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every whole text, under word counts and under the trained model.

    Both learn from the documents that are not ``held_out``.  A text's tokens are its
    words, lower-cased in A-Z, and one end.  ``base_score`` is their add-one unigram
    probability.  In ``score`` the model gives frequent words their own probability; rare
    words share that of their class by add-one counts, unseen words being one more of them.
    Every task holds the counts of frequent words, and all other words are joined with theirs.

    Null and empty texts have one token, the end.  Repeated rows are learnt and scored
    as often as they occur.  Other columns are ignored.  An empty table gives an empty
    result.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = rows.where("not held_out")
    counts = count_words(training)
    model = train(training, counts)
    frequent = np.isin(counts.words, model.known)
    all_tokens, all_types = counts.tokens, counts.types
    rare = float(all_tokens - counts.counts[frequent].sum() + all_types - frequent.sum() + 1)
    every = float(all_tokens + all_types + 1)
    shared = docs.sparkSession.sparkContext.broadcast((model, counts.words, counts.counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, known_counts = shared.value
        for batch, found, starts in token_slices(batches):
            at = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
            there = known[at] == found if len(known) else np.zeros(len(found), bool)
            base = np.where(there, np.log10((known_counts[at] + 1) / every) if len(known) else 0.0, 0.0)
            full = model.log_probabilities(found, starts)
            full += np.where(there & (model.targets(found) < 0), base + np.log10(every / rare), 0.0)
            sums = lambda x: np.add.reduceat(x, starts[:-1])
            others, ends = found[~there].view(np.int64), np.r_[0, np.cumsum(sums((~there).astype(np.int64)))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(np.diff(starts)),
                    pa.array(sums(there.astype(np.int64))),
                    pa.array(sums(base)),
                    pa.array(sums(full)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(others)),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "others"],
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, others array<long>"
    scored = stored(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "text_scores")
    n = F.coalesce("n", F.lit(0))
    others = (
        scored.select("row", F.explode("others").alias("word"))
        .join(counts.table, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10((n + 1) / F.lit(every))).alias("more_base"),
            F.sum(F.log10((n + 1) / F.lit(rare))).alias("more_score"),
        )
    )
    plus = lambda c, more: (F.col(c) + F.coalesce(F.col(more), F.lit(0))).alias(c)
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        plus("n_known", "more_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"),
        plus("score", "more_score"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents with what six sevenths of them teach."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return language_scores(read_table(spark, data_dir, "documents"), held_out)
