"""MinHash fingerprints of texts, their likeness, and documents joined by bands of them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.arrow_text import slices, texts
from tallyspark.llm.near_duplicates import confirmed_components
from tallyspark.llm.tables import WORD, stored, with_group_stats

#: Characters of a shingle; hash permutations, which give 16 bits of a fingerprint each.
SHINGLE, PERMUTATIONS = 6, 128
#: Values of a band.  Texts that agree in 90 percent of their shingles share one of the 21 bands
#: with a probability of 0.9999999, those that agree in 80 percent with 0.998.
BAND = 6
#: Characters that are hashed at once, so that all steps stay in the processor's cache.
PIECE = 1 << 16
SLICE_BYTES = 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def permutations() -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd) and summands of the permutations x -> a * x + b of 32-bit numbers."""
    a, b = np.random.default_rng(12).integers(0, 1 << 32, (2, PERMUTATIONS), np.uint32)
    return a | np.uint32(1), b


def shingle_hashes(pieces: list[tuple[str, int]]) -> np.ndarray:
    """Hashes of the first ``n`` shingles of each piece (text, n); shingles at its end are padded."""
    joined = "".join([text.ljust(n + SHINGLE - 1, "\0") for text, n in pieces])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    runs = np.array([[n, SHINGLE - 1] for _, n in pieces]).ravel()
    own = np.repeat(np.tile([True, False], len(pieces)), runs)[: 1 - SHINGLE]
    hashes = np.zeros(len(own), np.uint64)
    for at in range(SHINGLE):
        hashes = hashes * MIX + codes[at : at + len(own)]
    hashes = hashes[own]
    return ((hashes ^ (hashes >> np.uint64(31))) * MIX >> np.uint64(32)).astype(np.uint32)


def signatures(values: Sequence[str]) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit numbers for each text.

    Each is taken from the shingle that comes first in one permutation.  Long texts are hashed in
    pieces, whose minima are combined.
    """
    least = np.full((len(values), PERMUTATIONS), np.iinfo(np.uint32).max)
    a, b = permutations()

    def add(pieces: list[tuple[str, int]], owners: list[int]) -> None:
        hashes = shingle_hashes(pieces)
        starts = np.cumsum([0, *(n for _, n in pieces[:-1])])
        found = np.stack([np.minimum.reduceat(hashes * p + q, starts) for p, q in zip(a, b)], axis=1)
        np.minimum.at(least, owners, found)

    pieces, owners, size = [], [], 0
    for owner, text in enumerate(values):
        for at in range(0, len(text), PIECE):
            n = min(PIECE, len(text) - at)
            pieces.append((text[at : at + n + SHINGLE - 1], n))
            owners.append(owner)
            size += n
            if size >= PIECE:
                add(pieces, owners)
                pieces, owners, size = [], [], 0
    if pieces:
        add(pieces, owners)
    return (least & 0xFFFF).astype(np.uint16)


def fingerprinted(rows: DataFrame, text: str, others: Sequence[str] = ()) -> DataFrame:
    """``rows`` with a fingerprint in place of each of the given text columns, and their likeness.

    A fingerprint holds, for each of 128 random orders of all shingles of six characters, 16
    bits of the text's first one, as hexadecimal text.  The share of equal places
    estimates how many of two texts' shingles are common to both.  ``text`` becomes
    fingerprint, another text column c becomes c_fingerprint, and near_c is its likeness to ``text``, 0 to 1.

    Null texts count as empty.  Empty texts have equal fingerprints that are like no others.
    Equal texts have equal fingerprints; those in one batch are hashed once.  All other columns are
    kept, but for those with the names of new ones.  Repeated rows stay.  No rows give no rows.
    """
    columns = {text: "fingerprint"} | {c: f"{c}_fingerprint" for c in others}
    new = [T.StructField(c, T.StringType()) for c in columns.values()] + [T.StructField(f"near_{c}", T.DoubleType()) for c in others]
    kept = [f for f in rows.schema.fields if f.name not in {*columns, *(n.name for n in new)}]
    schema = T.StructType([*kept, *new])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(texts(batch, text), SLICE_BYTES):
                part = batch.slice(start, stop - start)
                every = pa.concat_arrays([texts(part, c) for c in columns]).dictionary_encode()
                found = signatures(every.dictionary.to_pylist())[every.indices.to_numpy()].reshape(len(columns), len(part), -1)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(f.name) for f in kept),
                        *(pa.array([s.astype(">u2").tobytes().hex() for s in column]) for column in found),
                        *(pa.array((column == found[0]).mean(axis=1)) for column in found[1:]),
                    ],
                    schema.names,
                )

    return rows.select(*(f.name for f in kept), *columns).mapInArrow(compare, schema)


def banded(docs: DataFrame) -> DataFrame:
    """(doc_id, bands) with one hash for each band of the text's signature."""

    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = texts(batch)
            for start, stop in slices(values, SLICE_BYTES):
                found = signatures(values.slice(start, stop - start).to_pylist()).astype(np.uint64)
                found = found[:, : PERMUTATIONS // BAND * BAND].reshape(len(found), -1, BAND)
                hashes = np.arange(found.shape[1], dtype=np.uint64) + np.zeros(found.shape[:2], np.uint64)
                for at in range(BAND):
                    hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX + found[:, :, at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), pa.array(list(hashes.view(np.int64)), pa.list_(pa.int64()))],
                    ["doc_id", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(hash_bands, "doc_id long, bands array<long>")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose ``size``-word shingle sets reach ``percent`` of their union.

    Documents that share a band of their fingerprints are candidates.  Each is linked with the first
    document of the band alone, so a band gives as many links as it has documents; all that hang together
    are then compared on their full shingle sets.  Of equal texts only the smallest doc_id is compared.

    Texts without words, null ones included, are linked with nothing.  Repeated rows fall into the
    same component.  Other columns are ignored.  An empty table gives an empty result.

    Returns doc_id, component_id (smallest doc_id reachable), kept.
    """
    told = docs.select("doc_id", F.md5("text").alias("content"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_shingles"))
    first = {"same": F.min("doc_id")}
    classes = with_group_stats(told.where("n_shingles > 0"), "content", "doc_id", first, {"same": F.min("same")})
    classes = stored(classes.select("doc_id", "same", "n_shingles").distinct(), "text_classes")
    reps = classes.where("doc_id = same")
    bands = stored(banded(docs.join(reps.select("doc_id"), "doc_id", "left_semi")), "bands")
    rows = bands.select("doc_id", F.explode("bands").alias("band"))
    links = with_group_stats(rows, "band", "doc_id", {"root": F.min("doc_id")}, {"root": F.min("root")}).select("doc_id", "root")
    found = confirmed_components(docs, reps, links, size, percent)
    component = F.coalesce("root", "same", "doc_id")
    return (
        docs.select("doc_id")
        .distinct()
        .join(classes.select("doc_id", "same"), "doc_id", "left")
        .join(found.select(F.col("doc_id").alias("same"), "root"), "same", "left")
        .select("doc_id", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
