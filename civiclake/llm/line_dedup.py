"""Remove lines that recur in many documents, with an index that can be undone.

A line's key is the line without white space at its ends and with A-Z in lower case.
``LineIndex`` holds, for every key, the exact number of documents with that line, and for
each shard of keys a cuckoo filter of those found in at least ``min_docs`` documents.
Adding documents raises the counts and removing them lowers them again; keys that cross
the threshold enter or leave their filter.  Looking up lines asks the filters first, so
only the few lines they report are checked against the exact counts.

Documents are worked on in blocks, and a block asks once for each of its distinct lines:
a line that stands in every document costs one row a block.

Defined results for odd rows: a null or empty text is one empty line; blank lines are
never dropped while ``min_length`` is at least 1; every row counts as a document of its
own, equal rows too; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from civiclake.llm.blocks import count_blocks, in_blocks
from civiclake.llm.cuckoo import CuckooFilter
from civiclake.llm.text import ASCII_SPACE, filled, free_name
from civiclake.session import materialize

MIN_DOCS = 10


@dataclass(frozen=True)
class LineIndex:
    """``counts``: key, shard, n_docs; ``filters``: shard, filter."""

    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_docs: int
    min_length: int


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """All lines, each line's document, the distinct keys and each line's key number."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    document = pc.list_parent_indices(split).to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim(lines, characters=ASCII_SPACE)).dictionary_encode()
    return lines, document, keys.dictionary, keys.indices.to_numpy()


def _digests(keys: pa.Array) -> list[bytes]:
    return [xxhash.xxh3_128_digest(k.as_py()) for k in keys.cast(pa.large_binary())]


def _numbers(keys: pa.ChunkedArray) -> np.ndarray:
    """16-byte keys as rows of two unsigned numbers."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


def block_lines(docs: DataFrame, n_blocks: int, n_shards: int, min_length: int) -> DataFrame:
    """block, shard, key, n_docs: each block's distinct lines and its documents with them."""

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, document, keys, number = _lines(filled(table["text"]))
        pairs = np.unique(document.astype(np.int64) * len(keys) + number)
        n_docs = np.bincount(pairs % max(len(keys), 1), minlength=len(keys))
        long_enough = pc.greater_equal(pc.utf8_length(keys), min_length)
        digests = pa.array(_digests(keys), pa.binary())
        found = pa.table({"key": digests, "n_docs": n_docs}).filter(long_enough)
        return found.add_column(0, "block", pa.repeat(key[0], found.num_rows))

    return (
        in_blocks(docs.select("doc_id", "text"), "block", n_blocks)
        .groupBy("block")
        .applyInArrow(count, "block bigint, key binary, n_docs bigint")
        .select("block", F.pmod(F.xxhash64("key"), F.lit(n_shards)).alias("shard"), "key", "n_docs")
    )


def empty_index(docs: DataFrame, min_docs: int = MIN_DOCS, min_length: int = 1) -> LineIndex:
    """An index without lines, with shards for a corpus of about the size of ``docs``."""
    spark = docs.sparkSession
    return LineIndex(
        spark.createDataFrame([], "key binary, shard bigint, n_docs bigint"),
        spark.createDataFrame([], "shard bigint, filter binary"),
        count_blocks(docs),
        min_docs,
        min_length,
    )


def _changed(index: LineIndex, lines: DataFrame, sign: int) -> LineIndex:
    both = index.counts.select("key", "shard", "n_docs", F.col("n_docs").alias("old")).unionByName(
        lines.select("key", "shard", (sign * F.col("n_docs")).alias("n_docs"), F.lit(0).cast("long").alias("old"))
    )
    counts = materialize(both.groupBy("key", "shard").agg(F.sum("n_docs").alias("n_docs"), F.sum("old").alias("old")))
    now, before = F.col("n_docs") >= index.min_docs, F.col("old") >= index.min_docs

    def update(filters: pa.Table, changes: pa.Table) -> pa.Table:
        entering = _numbers(changes["key"].filter(changes["enters"]))
        leaving = _numbers(changes["key"].filter(pc.invert(changes["enters"])))
        held = filters["filter"].to_pylist()
        cuckoo = CuckooFilter.from_bytes(held[0]) if held else CuckooFilter.for_keys(len(entering))
        cuckoo.delete(leaving)
        cuckoo.insert(entering)
        shard = (filters if held else changes)["shard"][0].as_py()
        return pa.table({"shard": [shard], "filter": pa.array([cuckoo.to_bytes()], pa.binary())})

    crossing = counts.where(now != before).select("shard", "key", now.alias("enters"))
    filters = index.filters.groupBy("shard").cogroup(crossing.groupBy("shard"))
    return LineIndex(
        counts.where("n_docs > 0").drop("old"),
        materialize(filters.applyInArrow(update, "shard bigint, filter binary")),
        index.n_shards,
        index.min_docs,
        index.min_length,
    )


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    return _changed(index, block_lines(docs, count_blocks(docs), index.n_shards, index.min_length), 1)


def remove_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """Undo ``add_documents`` for ``docs``, which must be in the index with these texts."""
    return _changed(index, block_lines(docs, count_blocks(docs), index.n_shards, index.min_length), -1)


def frequent_lines(index: LineIndex, lines: DataFrame) -> DataFrame:
    """block, key: the lines of ``lines`` that the index has in ``min_docs`` documents."""

    def reported(asked: pa.Table, filters: pa.Table) -> pa.Table:
        if not asked.num_rows or not filters.num_rows:
            return asked.slice(0, 0)
        cuckoo = CuckooFilter.from_bytes(filters["filter"][0].as_py())
        return asked.filter(pa.array(cuckoo.contains(_numbers(asked["key"]))))

    maybe = (
        lines.select("shard", "block", "key")
        .groupBy("shard")
        .cogroup(index.filters.groupBy("shard"))
        .applyInArrow(reported, "shard bigint, block bigint, key binary")
    )
    exact = index.counts.where(F.col("n_docs") >= index.min_docs).select("key")
    return maybe.join(exact, "key", "left_semi").select("block", "key")


def drop_lines(docs: DataFrame, frequent: DataFrame, n_blocks: int) -> DataFrame:
    """``docs`` without their frequent lines, and with ``n_lines`` and ``n_dropped``.

    The two counts get underscores added to their names where ``docs`` has such columns.
    """
    block, n_lines, n_dropped = (free_name(docs.columns, x) for x in ("block", "n_lines", "n_dropped"))
    place = docs.columns.index("text")

    def drop(table: pa.Table, listed: pa.Table) -> pa.Table:
        texts = filled(table["text"])
        lines, document, keys, number = _lines(texts)
        dropped = set(listed["key"].to_pylist())
        gone = np.array([d in dropped for d in _digests(keys)], bool)[number]
        n = len(texts)
        kept = np.bincount(document[~gone], minlength=n)
        all_lines = np.bincount(document, minlength=n)
        offsets = pa.array(np.r_[0, np.cumsum(kept)], pa.int32())
        left = pa.ListArray.from_arrays(offsets, lines.filter(pa.array(~gone)))
        text = pc.binary_join(left, pa.scalar("\n", pa.large_string())).cast(table.schema.field("text").type)
        table = table.set_column(place, "text", text).drop_columns([block])
        return table.append_column(n_lines, pa.array(all_lines)).append_column(n_dropped, pa.array(all_lines - kept))

    counts = [StructField(n_lines, LongType()), StructField(n_dropped, LongType())]
    return (
        in_blocks(docs, block, n_blocks)
        .groupBy(block)
        .cogroup(frequent.groupBy("block"))
        .applyInArrow(drop, StructType([*docs.schema.fields, *counts]))
    )


def dedup_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_length: int = 1) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` of its own documents."""
    empty = empty_index(docs, min_docs, min_length)
    lines = materialize(block_lines(docs, empty.n_shards, empty.n_shards, min_length))
    index = _changed(empty, lines, 1)
    return drop_lines(docs, materialize(frequent_lines(index, lines)), empty.n_shards)
