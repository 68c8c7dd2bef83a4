"""Byte-level BPE as a transducer with bounded lookahead, and its incremental decoder."""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import slices, texts, vocabulary
from tallyspark.llm.tables import read_table

#: How this vocabulary splits text into pieces before merging, as its format defines it.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Characters handled at a time, known pieces kept by a worker, bytes of text per Arrow batch.
STRETCH, KNOWN_PIECES, BATCH_BYTES = 1 << 16, 600_000, 8 << 20
#: Characters up to which a piece is kept for later texts.
KNOWN_LENGTH = 64


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Encodes text to token ids and back, holding a bounded stretch of it."""

    def __init__(self, vocabulary_json: str):
        content = json.loads(vocabulary_json)
        ids, letters = content["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.single = {byte: ids[letter] for letter, byte in letters.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes = {i: bytes(map(letters.__getitem__, t)) for t, i in ids.items() if t not in self.special}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.lookahead = sufficient_lookahead([(ids[a], ids[b], ids[a + b]) for a, b in merges], self.bytes)
        self.window = 2 * self.lookahead + max(map(len, self.bytes.values()))
        self.pieces = regex.compile(PIECES)
        self.splits = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def merge(self, tokens: list[int]) -> list[int]:
        """Applies the leftmost merge of lowest rank until none is left."""
        rank, none = self.ranks.get, len(self.merged)
        ranks = [rank(pair, none) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            tokens[at : at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((tokens[at - 1], tokens[at]), none)
            if at < len(ranks):
                ranks[at] = rank((tokens[at], tokens[at + 1]), none)
        return tokens

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one piece, emitted once no later byte can change them."""
        out: list[int] = []
        start = 0
        while True:
            window = piece[start : start + self.window]
            tokens = self.merge([self.single[b] for b in window])
            if start + len(window) == len(piece):
                return out + tokens
            stable, end = len(window) - self.lookahead, 0
            for token in tokens:
                end += len(self.bytes[token])
                if end > stable:
                    break
                out.append(token)
                start += len(self.bytes[token])

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids (as 32-bit integers) of the text, stretch by stretch."""
        known = self.known
        for part in self.splits.split(text) if self.splits else [text]:
            if part in self.special:
                yield array("i", [self.special[part]]).tobytes()
                continue
            for stretch in stretches(part):
                found = self.pieces.findall(stretch)
                new = set(found).difference(known)
                for piece in new:
                    known[piece] = array("i", self.encode_piece(piece.encode())).tobytes()
                yield b"".join(map(known.__getitem__, found))
                for piece in new:
                    if len(piece) > KNOWN_LENGTH:
                        del known[piece]
            if len(known) > KNOWN_PIECES:
                known.clear()

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that are not UTF-8 become the replacement character."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        out = [
            machine.decode(b"".join(map(self.bytes.__getitem__, ids[at : at + STRETCH])))
            for at in range(0, len(ids), STRETCH)
        ]
        return "".join(out) + machine.decode(b"", final=True)


@lru_cache(maxsize=1)
def transducer(vocabulary_json: str) -> Transducer:
    """The transducer of a vocabulary, kept with its known pieces for a worker's later tasks."""
    return Transducer(vocabulary_json)


def stretches(text: str) -> Iterator[str]:
    """The text in parts of about ``STRETCH`` characters, cut only before white space that follows a word."""
    safe, start = regex.compile(r"(?<=\P{White_Space})\p{White_Space}"), 0
    while len(text) - start > STRETCH and (cut := safe.search(text, start + STRETCH)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def sufficient_lookahead(merges: list[tuple[int, int, int]], content: dict[int, bytes]) -> int:
    """Bytes after a token's end from which it can no longer change.

    A byte can change a token to its left only through a chain of merges: it decides whether
    a token is taken by its right neighbour, which decides about the next token, and so on,
    each by a merge of higher rank than the one before.  Going through the merges by rank,
    ``reach`` is the longest such chain, in bytes, that starts at the right end of a token.
    """
    reach: dict[int, int] = {}
    last: dict[int, int] = {}
    longest = 0
    for left, right, merged in merges:
        chain, part = 0, right
        while part is not None:
            chain, part = max(chain, reach.get(part, 0)), last.get(part)
        reach[left] = max(reach.get(left, 0), len(content[right]) + chain)
        last.setdefault(merged, right)
        longest = max(longest, reach[left])
    return longest + max(map(len, content.values()))


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of every text: doc_id, token_ids array<int>.

    Strings of special tokens inside a text become those tokens; nothing is added.  Null and
    empty texts give an empty array.  Repeated rows are encoded alike.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary("byte_bpe_50k.json", path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(shared.value)
        for batch in batches:
            values = texts(batch)
            for start, stop in slices(values, BATCH_BYTES):
                coded = [b"".join(coder.encode(t.as_py())) for t in values.slice(start, stop - start)]
                ends = np.cumsum([0, *map(len, coded)]) // 4
                ids = pa.array(np.frombuffer(b"".join(coded), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), lists], ["doc_id", "token_ids"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>")


def decode_texts(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with the decoded ``text``; special tokens are kept."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary("byte_bpe_50k.json", path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [coder.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*part.schema.names, "text"])

    rows = encoded.select("doc_id", "token_ids")
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"doc_id {kind}, token_ids array<int>, text string")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Digests of every text's token ids and of what they decode to.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by commas), decoded_sha256.
    """
    return decode_texts(encode_texts(docs, path), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes all documents."""
    return round_trip(read_table(spark, data_dir, "documents"))
