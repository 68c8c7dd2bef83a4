"""Texts in Arrow batches: the pieces that the operators written in Python share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def texts(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The column as large strings, nulls as empty texts."""
    return pc.fill_null(batch.column(column).cast(pa.large_string()), "")


def slices(values: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Consecutive (start, stop) ranges of about ``most_bytes`` each, one text at least."""
    ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(values):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield start, stop
        start = stop


def words(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and for each text where its words start.

    The second result has one entry more than there are texts: the number of words.
    """
    lists = pc.ascii_split_whitespace(values)
    flat, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    there = pc.not_equal(flat, "")
    counts = np.bincount(owner[there.to_numpy(zero_copy_only=False)], minlength=len(values))
    return flat.filter(there), np.concatenate([[0], np.cumsum(counts)])


def vocabulary(name: str, path: str | None = None) -> str:
    """Content of a vocabulary file: ``path``, or ``name`` in the folder TOKENIZER_DIR.

    The caller broadcasts it: a vocabulary has a fixed size of a few megabytes.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
