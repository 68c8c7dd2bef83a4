"""Passages that repeat across documents: runs of sentence parts, hashed and joined globally."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import slices, texts
from tallyspark.llm.tables import read_table, stored

#: A run has at least so many parts and words.
RUN_PARTS, RUN_WORDS = 3, 16
#: Words in the longest part.
PART_WORDS = 10
SLICE_BYTES = 4 << 20
#: Sentences end here.  So do clauses: a passage inside a longer sentence then still has whole parts.
SENTENCE = re.compile(r"[^.!?,;:|\n。！？]*(?:[.!?,;:|\n。！？]+\s*|\Z)")
#: Characters of scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
#: A word, or one character of such a script, with the white space around it.
WORD = re.compile(rf"\s*(?:[{UNSPACED}]|[^\s{UNSPACED}]+)\s*")
SPACED_WORD = re.compile(r"\s*\S+\s*")
FACTOR = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power 0 to n - 1, modulo 2^64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(max(0, n - 1), base, np.uint64)])[:n]


def cuts(words: list[str]) -> list[int]:
    """Places after the word with the least hash of every ``PART_WORDS`` in a row, the last word left out."""
    hashes = list(map(zlib.crc32, " ".join(words[:-1]).encode().split(b" ")))
    found, at = [], -1
    for end in range(PART_WORDS, len(hashes) + 1):
        if at < end - PART_WORDS:
            window = hashes[end - PART_WORDS : end]
            at = end - 1 - window[::-1].index(min(window))
        elif hashes[end - 1] <= hashes[at]:
            at = end - 1
        else:
            continue
        found.append(at + 1)
    return found


def parts(sentence: str) -> list[tuple[str, str, int]]:
    """The parts of a sentence: text, words joined by single spaces, and twice the number of words.

    A character of a script without spaces counts as half a word.  A sentence of more than
    ``PART_WORDS`` words or such characters is also cut within.  These cuts depend on the
    words around them alone, so they are the same wherever a passage stands.
    """
    unspaced = not sentence.isascii() and HAS_UNSPACED.search(sentence)
    words = sentence.split()
    if not unspaced and len(words) <= PART_WORDS:
        return [(sentence, " ".join(words), 2 * len(words))]
    spaced = (WORD if unspaced else SPACED_WORD).findall(sentence)
    if unspaced:
        words = [w.strip() for w in spaced]
    places = [0, *cuts(words), len(words)]
    found = []
    for at, to in zip(places, places[1:]):
        single = sum(HAS_UNSPACED.match(w) is not None for w in words[at:to]) if unspaced else 0
        found.append(("".join(spaced[at:to]), " ".join(words[at:to]), 2 * (to - at) - single))
    return found


def runs(text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The parts of a text, the sentence each is from, and for each start of a run its end and hash.

    A run ends as soon as it is long enough.  White space between words does not matter.
    """
    found = [(i, *part) for i, s in enumerate(filter(None, SENTENCE.findall(text))) for part in parts(s)]
    sentence, pieces, joined, halves = zip(*found) if found else ((), (), (), ())
    total = np.cumsum([0, *halves])
    ends = np.maximum(np.searchsorted(total, total[:-1] + 2 * RUN_WORDS), np.arange(len(pieces)) + RUN_PARTS)
    ends = ends[ends <= len(pieces)]
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in joined], np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers(pow(FACTOR, -1, 1 << 64), len(hashes)))]
    mixed = (sums[ends] - sums[: len(ends)]) * powers(FACTOR, len(ends))
    return list(pieces), np.array(sentence, np.int64), ends, (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def without_repeats(text: str, elsewhere: np.ndarray) -> tuple[str, int, int]:
    """The text without parts of runs that are in ``elsewhere`` or came before; sentences, and those cut."""
    pieces, sentence, ends, found = runs(text)
    _, first = np.unique(found, return_index=True)
    again = np.isin(found, elsewhere)
    again |= ~np.isin(np.arange(len(found)), first)
    change = np.zeros(len(pieces) + 1, np.int64)
    np.add.at(change, np.flatnonzero(again), 1)
    np.add.at(change, ends[again], -1)
    gone = np.cumsum(change)[:-1] > 0
    return "".join(s for s, g in zip(pieces, gone) if not g), len(set(sentence.tolist())), len(set(sentence[gone].tolist()))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages that an earlier document has.

    A passage repeats when a run of ``RUN_PARTS`` or more parts of sentences with ``RUN_WORDS``
    or more words does.  Its first place, in the document with the smallest doc_id, stays;
    every part that such a run covers elsewhere goes.  Parts have ``PART_WORDS`` words at most,
    with or without punctuation, so every passage of 50 words (or 100 characters of a script
    without spaces) holds whole runs.  Up to ``PART_WORDS`` words at either end of it can stay.

    Null texts count as empty and come back empty.  Rows that repeat a doc_id are the same
    document, so they don't count as repeats of each other.  Other columns are ignored.  An
    empty table gives an empty result.

    Returns doc_id, text, n_sentences, n_removed (sentences that lost at least a part).
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = texts(batch)
            for start, stop in slices(values, SLICE_BYTES):
                found = [np.unique(runs(t.as_py())[3]) for t in values.slice(start, stop - start)]
                ids = batch.column("doc_id").slice(start, stop - start)
                owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(np.concatenate(found))], ["doc_id", "run"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = texts(batch)
            for start, stop in slices(values, SLICE_BYTES):
                rows = zip(values.slice(start, stop - start), batch.column("elsewhere").slice(start, stop - start))
                done = [without_repeats(t.as_py(), e.values.to_numpy() if e.is_valid else np.zeros(0, np.int64)) for t, e in rows]
                columns = [pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), *columns], ["doc_id", "text", "n_sentences", "n_removed"]
                )

    rows = docs.select("doc_id", "text")
    places = stored(rows.mapInArrow(hashed, "doc_id long, run long"), "runs")
    repeated = places.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    elsewhere = (
        places.join(repeated.select("run", "first"), "run")
        .where("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_set("run").alias("elsewhere"))
    )
    return rows.join(stored(elsewhere, "repeated_runs"), "doc_id", "left").mapInArrow(
        cleaned, "doc_id long, text string, n_sentences long, n_removed long"
    )


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that an earlier one has."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
