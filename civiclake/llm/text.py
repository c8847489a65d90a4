"""Words of whole Arrow columns of text, and Arrow batches gathered to a size."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The white space that parts words: blank, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def filled(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One contiguous array of text with empty strings for nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words begin (and the end)."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    there = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(there)])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
    return words.filter(pa.array(there)), before[ends.astype(np.int64)]


def in_chunks(batches: Iterable[pa.RecordBatch], n_bytes: int) -> Iterator[pa.Table]:
    """Join batches into tables of about ``n_bytes``; larger batches are cut by rows."""
    held, size = [], 0
    for batch in batches:
        rows = max(1, int(batch.num_rows * n_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            held.append(part)
            size += part.nbytes
            if size >= n_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
    del held
    return_memory()


def return_memory() -> None:
    """Give freed memory back to the system: Spark keeps Python workers for later tasks.

    Without this, a worker holds what its largest task needed, beside the memory of the JVM.
    """
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):  # other C libraries than glibc
        ctypes.CDLL(None).malloc_trim(0)


def free_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
