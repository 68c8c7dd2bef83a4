"""Token counts: batches of words go to the tokenizer, only lengths come back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import slices, texts, vocabulary, words
from tallyspark.llm.tables import read_table

#: Bytes of text per slice, and known words kept by a Python worker.
SLICE_BYTES, KNOWN_WORDS = 4 << 20, 500_000


class WordLengths:
    """Number of tokens of single words, with those seen lately kept."""

    def __init__(self, vocabulary_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def __call__(self, distinct: list[str]) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = [w for w in distinct if w not in self.known]
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, found), strict=True))
        return np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = 2048) -> DataFrame:
    """Number of tokens of every text, without begin, end or other added tokens.

    White space always separates tokens of this kind of vocabulary (its pre-tokenizer drops
    it), so texts are split there: each distinct word of a slice is encoded once, and a
    text's count is the sum over its words.  Slices hold about ``SLICE_BYTES`` of text.

    Null and empty texts have no tokens.  Repeated rows are counted alike.  Other columns are
    ignored.  An empty table gives an empty result.

    Returns doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary("word_bpe_49k.json", path))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = WordLengths(shared.value)
        for batch in batches:
            values = texts(batch)
            for start, stop in slices(values, SLICE_BYTES):
                part = values.slice(start, stop - start)
                found, starts = words(part)
                coded = found.dictionary_encode()
                sums = np.concatenate([[0], np.cumsum(measure(coded.dictionary.to_pylist())[coded.indices.to_numpy()])])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, stop - start),
                        pc.binary_length(part).cast(pa.int64()),
                        pa.array(sums[starts[1:]] - sums[starts[:-1]]),
                    ],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    counted = docs.select("doc_id", "text").mapInArrow(lengths, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, data_dir, "documents"))
