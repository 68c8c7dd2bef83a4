"""Quality scores from compression: good text shrinks more with a dictionary of good text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import texts
from tallyspark.llm.tables import read_table

#: Labelled documents per class to learn from, and the longest (in characters) among them.
SAMPLE_DOCUMENTS, SAMPLE_LENGTH = 2000, 20_000
DICTIONARY_BYTES, LEVEL = 256 << 10, 3
#: Texts are compressed in windows of about this many bytes.  A dictionary saves the more the
#: shorter a text is, so scores of whole texts would depend on their length.
WINDOW_BYTES = 2048


class Model(NamedTuple):
    """Dictionaries of both classes, and the logistic curve from size difference to score."""

    bad: bytes
    good: bytes
    slope: float
    intercept: float


class Compressors:
    """Compressed-size difference of texts under the dictionaries of bad and good text."""

    def __init__(self, bad: bytes, good: bytes):
        self.both = []
        for content in (bad, good):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.both.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))

    def __call__(self, text: bytes) -> float:
        """Over 0 if the good dictionary helps more; at most 1 and at least -1.

        Sizes are added up over windows of equal length that together cover the whole text.
        """
        if not text:
            return 0.0
        n = -(-len(text) // WINDOW_BYTES)
        windows = [text[len(text) * i // n : len(text) * (i + 1) // n] for i in range(n)]
        bad, good = (sum(len(c.compress(w)) for w in windows) for c in self.both)
        return (bad - good) / max(bad, good)


def fit(examples: list[tuple[bytes, int]]) -> Model:
    """Learns from (text, label) pairs: dictionaries from one half, the curve from the other.

    The curve is a logistic regression in one variable, fitted by Newton steps with a slight
    penalty, and with both classes weighing the same.
    """
    halves = {label: [t for t, y in examples if y == label and t] for label in (0, 1)}
    if min(map(len, halves.values())) < 20:
        raise ValueError("quality scores need at least 20 labelled texts of each class")
    bad, good = (
        zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, own[::2])) // 4), own[::2]).as_bytes()
        for own in (halves[0], halves[1])
    )
    measure = Compressors(bad, good)
    x = np.array([[measure(t), 1.0] for label in (0, 1) for t in halves[label][1::2]])
    y = np.repeat([0.0, 1.0], [len(halves[label][1::2]) for label in (0, 1)])
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())) * len(y)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 1e-3 * beta
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.linalg.solve(curvature, slope)
    return Model(bad, good, float(beta[0]), float(beta[1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> list[tuple[bytes, int]]:
    """At most ``most`` texts of each class, the same ones on every run.

    The sample is drawn from the labels (doc_id, quality), so its ids have a fixed size.
    """
    picked = None
    for label in (0, 1):
        own = labels.where(F.col("quality") == label).select("doc_id", "quality").distinct()
        own = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        picked = own if picked is None else picked.union(own)
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text").between(1, SAMPLE_LENGTH))
        .join(F.broadcast(picked), "doc_id")
        .select("doc_id", "text", "quality")
        .collect()
    )
    return [(r.text.encode(), r.quality) for r in sorted(rows, key=lambda r: (r.doc_id, r.text))]


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Score of every whole text, 0 to 1: the higher, the likelier it is good.

    Null and empty texts get the score of texts that both dictionaries fit alike.  Repeated
    rows are scored alike.  Other columns are ignored.  An empty table gives an empty result.

    Returns doc_id, score, predicted (1 from a score of 0.5).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good, slope, intercept = shared.value
        measure = Compressors(bad, good)
        for batch in batches:
            found = np.array([measure(t.as_buffer().to_pybytes()) for t in texts(batch).cast(pa.large_binary())])
            score = 1 / (1 + np.exp(-np.clip(slope * found + intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents with a model learnt from two thirds of the labels; no documents give no scores."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    columns = ["doc_id", held_out.alias("held_out"), "score", "predicted"]
    if docs.isEmpty():  # nothing to learn from, and nothing to score
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).select(columns)
    return score_quality(docs, fit(labelled_sample(docs, labels.where(~held_out)))).select(columns)
