"""Near-duplicate documents by SimHash fingerprints searched in BK-trees.

A document's fingerprint has a bit set where over half of its word shingles' hashes have
it.  Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
linked documents form one component.

Only distinct fingerprints are searched.  Two fingerprints within the distance agree in
at least one of ``max_bits + 1`` bands of bits, so each band value has a BK-tree of the
fingerprints that share it: children are keyed by their Hamming distance to the parent,
and a search follows only the edges within the distance.  Many trees are grown and
searched at once as arrays.  A tree goes to the task that searches it instead of being
broadcast, since the trees grow with the corpus.  Each task reports links that connect
its fingerprints, not every pair.

Defined results for odd rows: null, empty and blank texts have fingerprint zero and are
linked like any other; shorter texts than a shingle hash as one; null ids are ignored
when a component is named; rows that share a ``doc_id`` keep one row each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.text import filled, free_name, return_memory
from civiclake.operators.graph import connected_components
from civiclake.session import materialize, scratch_path

FINGERPRINTS_A_SHARD = 200_000
HASHES_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """The SimHash of a text's word shingles, repeats included, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype=">u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[part : part + HASHES_AT_ONCE].view(np.uint8)
        votes += np.unpackbits(octets).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the unsigned 64 bits in a signed long)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = filled(batch["text"]).cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py(), shingle, seed) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )
        return_memory()

    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint bigint")


def grow_trees(values: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One BK-tree for each run of equal ``tree`` numbers.

    Returns each value's root, and the trees' edges as sorted keys (65 * parent +
    distance) with the child at the end of each.
    """
    first = np.r_[True, tree[1:] != tree[:-1]]
    root = np.flatnonzero(first)[np.cumsum(first) - 1]
    waiting, at = np.flatnonzero(~first), root[~first]
    keys, children = [], []
    while len(waiting):
        key = at * 65 + np.bitwise_count(values[waiting] ^ values[at])
        order = np.argsort(key, kind="stable")
        key, waiting = key[order], waiting[order]
        new = np.r_[True, key[1:] != key[:-1]]
        keys.append(key[new])
        children.append(waiting[new])
        at = waiting[new][np.cumsum(new) - 1][~new]
        waiting = waiting[~new]
    edges, ends = (np.concatenate([np.empty(0, np.int64), *x]) for x in (keys, children))
    order = np.argsort(edges)
    return root, edges[order], ends[order]


def search_trees(values: np.ndarray, tree: np.ndarray, max_bits: int, at_once: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of value pairs of one tree that differ in at most ``max_bits`` bits."""
    root, edges, ends = grow_trees(values, tree)
    for start in range(0, len(values), at_once):
        query = np.arange(start, min(start + at_once, len(values)))
        node = root[query]
        while len(query):
            distance = np.bitwise_count(values[query] ^ values[node]).astype(np.int64)
            near = (distance <= max_bits) & (node < query)
            yield query[near], node[near]
            low = np.searchsorted(edges, node * 65 + np.maximum(distance - max_bits, 0))
            high = np.searchsorted(edges, node * 65 + np.minimum(distance + max_bits, 64), "right")
            width = high - low
            query = np.repeat(query, width)
            step = np.arange(len(query)) - np.repeat(np.cumsum(width) - width, width)
            node = ends[np.repeat(low, width) + step]


def _joining(pairs: Iterable[tuple[np.ndarray, np.ndarray]], size: int) -> list[tuple[int, int]]:
    """Of all pairs, those that join two groups not joined before."""
    leader = list(range(size))

    def find(x: int) -> int:
        while leader[x] != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    kept = []
    for left, right in pairs:
        for a, b in zip(left.tolist(), right.tolist()):
            x, y = find(a), find(b)
            if x != y:
                leader[x] = y
                kept.append((a, b))
    return kept


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b): links that connect all ``fingerprint`` values within ``max_bits`` bits."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    bands = [
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1))
        for low, high in zip(cuts, cuts[1:])
    ]
    n_shards = 1 + distinct.count() * len(bands) // FINGERPRINTS_A_SHARD

    def link(table: pa.Table) -> pa.Table:
        band, value, prints = (table[c].to_numpy() for c in ("band", "value", "fingerprint"))
        order = np.lexsort((prints, value, band))
        band, value, prints = band[order], value[order], prints[order].view(np.uint64)
        tree = np.cumsum(np.r_[True, (band[1:] != band[:-1]) | (value[1:] != value[:-1])])
        pairs = np.array(_joining(search_trees(prints, tree, max_bits), len(prints)), np.int64).reshape(-1, 2)
        ends = prints.view(np.int64)[pairs]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return (
        distinct.select("fingerprint", F.posexplode(F.array(*bands)).alias("band", "value"))
        .withColumn("shard", F.pmod(F.xxhash64("band", "value"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(link, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable."""
    hashed = materialize(fingerprints(docs, shingle, seed))
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    linked = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    grouped = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return hashed.join(grouped.join(named, "component"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest ``doc_id``, nulls last.

    Rows are numbered in a written copy, so that those with equal or null ids are told apart.
    """
    row = free_name(docs.columns, "row")
    path = scratch_path(docs.sparkSession, "numbered")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    key = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    found = near_duplicates(numbered.select(key.alias("doc_id"), "text"), **options)
    kept = found.where("doc_id.row = component_id.row")
    return numbered.join(kept.select(F.col("doc_id.row").alias(row)), row, "left_semi").select(docs.columns)
