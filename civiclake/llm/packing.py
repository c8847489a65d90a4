"""Pack tokenised documents into training sequences by first-fit decreasing.

Documents are dealt into groups by the hash of their id, and every group is packed on its
own.  A document longer than a sequence gives full sequences and one remainder.  The
remainders go, longest first, into the first sequence with room, found through a
tournament tree of the sequences' free capacities.  The little room that is left is then
filled by cutting documents of the emptiest sequences.  What remains of a group's last
sequence is cut into power-of-two lengths, which need no padding.

Defined results for odd rows: a null or empty text is its end token alone; rows that share
a ``doc_id`` are packed one by one; an empty table gives no pieces.  Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from civiclake.llm.blocks import count_blocks, in_blocks
from civiclake.llm.text import filled, return_memory, split_words

SEQUENCE = 4096
GROUP_BYTES = 12 << 20
END = 2
TEXTS_AT_ONCE = 4096  # the tokenizer's results are large objects
WORDS_A_LINE = 64
RUNS_AT_ONCE = 1 << 18  # bounds the memory of index arrays

# Sentence marks that a tokenizer parts from the letter or digit before them.
TAIL = r"^(?P<core>.*[\p{L}\p{N}])(?P<tail>[.,!*$%&#|;:?]+)$"
# In lower case this letter ends in an accent, so marks after it are not parted.
ACCENTED = "İ"


class TextEncoder:
    """Token ids of many texts, encoding each distinct word once.

    This is exact for tokenizers that drop white space, as their words do not influence
    each other; others encode whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = self._flat(["a b,"])[0].tolist() == self._flat(["a", "b", ","])[0].tolist()
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab() if suffix else {}
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _flat(self, texts: list[str], at_once: int = TEXTS_AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
        ids, length = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for part in range(0, len(texts), at_once):
            encoded = self.tokenizer.encode_batch_fast(texts[part : part + at_once], add_special_tokens=False)
            found = [x.ids for x in encoded]
            length.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(length[-1].sum())))
        return np.concatenate(ids), np.concatenate(length)

    def _plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of small letters a-z, which cost less in lines than one by one.

        Where the tokenizer marks the last token of a word, the marks part the words again.
        """
        if self.ends_word.any():
            cuts = pa.array(np.append(np.arange(0, len(words), WORDS_A_LINE), len(words)), pa.int32())
            lines = pc.binary_join(pa.ListArray.from_arrays(cuts, words.cast(pa.string())), " ")
            ids, _ = self._flat(lines.to_pylist(), TEXTS_AT_ONCE // WORDS_A_LINE)
            last = np.flatnonzero(self.ends_word[ids])
            if len(last) == len(words):
                return ids, np.diff(last, prepend=-1)
        return self._flat(words.to_pylist())

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words: letter case and sentence marks are set apart first."""
        parts = pc.extract_regex(pc.if_else(pc.match_substring(words, ACCENTED), None, words), TAIL)
        core = pc.coalesce(pc.struct_field(parts, "core"), words)
        tail = pc.fill_null(pc.struct_field(parts, "tail"), "")
        special = pc.match_substring(core, "<|")
        core = pc.if_else(special, core, pc.ascii_lower(core))
        both = pa.concat_arrays([core, tail]).dictionary_encode()
        plain = pc.match_substring_regex(both.dictionary, "^[a-z]+$")
        found = [self._plain(both.dictionary.filter(plain)), self._flat(both.dictionary.filter(pc.invert(plain)).to_pylist())]
        ids, length = (np.concatenate(x) for x in zip(*found))
        place = np.empty(len(plain), np.int64)
        place[np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(plain))
        order = place[both.indices.to_numpy().reshape(2, -1).T.ravel()]
        ids, length = _gather(ids, length, order)
        return ids, length.reshape(-1, 2).sum(1)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end`` after each text, and where each text begins (and the end)."""
        if self.by_word:
            words, starts = split_words(texts)
            distinct = words.dictionary_encode()
            ids, length = self._distinct(distinct.dictionary)
            order = distinct.indices.to_numpy()
        else:
            ids, length = self._flat(texts.to_pylist())
            order, starts = np.arange(len(texts)), np.arange(len(texts) + 1)
        ids, length = np.append(ids, np.uint32(end)), np.append(length, 1)
        order = np.insert(order.astype(np.int64), starts[1:], len(length) - 1)
        ids, length = _gather(ids, length, order)
        at = np.concatenate([[0], np.cumsum(length)])
        return ids, at[starts + np.arange(len(starts))]


def _gather(values: np.ndarray, length: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` of the given lengths, put in ``order``."""
    start = np.cumsum(length) - length
    taken = length[order]
    found = np.empty(int(taken.sum()), values.dtype)
    done = 0
    for part in range(0, len(order), RUNS_AT_ONCE):
        width = taken[part : part + RUNS_AT_ONCE]
        ends = np.cumsum(width)
        n = int(ends[-1])
        shift = start[order[part : part + RUNS_AT_ONCE]] - (ends - width)
        found[done : done + n] = values[np.repeat(shift, width) + np.arange(n)]
        done += n
    return found, taken


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
    return TextEncoder(definition)


class CapacityTree:
    """A tournament tree: every inner node holds the larger free capacity below it."""

    def __init__(self, n: int, capacity: int):
        self.leaves = 1 << max(n - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first bin with room for it, and return the bin."""
        node, free = 1, self.free
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        found = node - self.leaves
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found


Piece = tuple[int, int, int]  # document, start, length


def first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    tree, bins = CapacityTree(len(pieces), capacity), []
    for piece in sorted(pieces, key=lambda p: (-p[2], p)):
        place = tree.place(piece[2])
        if place == len(bins):
            bins.append([])
        bins[place].append(piece)
    return bins


def fill_gaps(bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Move or cut pieces of the emptiest bins until all but the last are full."""
    used = sorted(((sum(p[2] for p in b), b) for b in bins), key=lambda x: -x[0])
    full, first, last = [], 0, len(used) - 1
    size = [u for u, _ in used]
    while first < last:
        gap = capacity - size[first]
        if not gap:
            full.append(used[first][1])
            first += 1
            continue
        document, start, length = used[last][1].pop()
        moved = min(gap, length)
        used[first][1].append((document, start + length - moved, moved))
        if moved < length:
            used[last][1].append((document, start, length - moved))
        size[first] += moved
        size[last] -= moved
        last -= not size[last]
    return full + [b for _, b in used[first : last + 1]]


def cut_to_powers(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces of a part-filled sequence as sequences of power-of-two lengths."""
    total, waiting, cut = sum(p[2] for p in pieces), pieces[::-1], []
    for size in (1 << k for k in reversed(range(total.bit_length())) if total >> k & 1):
        cut.append([])
        while size:
            document, start, length = waiting.pop()
            taken = min(size, length)
            cut[-1].append((document, start, taken))
            size -= taken
            if taken < length:
                waiting.append((document, start + taken, length - taken))
    return cut


def pack_lengths(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences for documents of these lengths; each token lies in exactly one piece."""
    whole = [[(d, s, capacity)] for d, n in enumerate(lengths) for s in range(0, n - capacity + 1, capacity)]
    rest = [(d, n - n % capacity, n % capacity) for d, n in enumerate(lengths) if n % capacity]
    bins = fill_gaps(first_fit_decreasing(rest, capacity), capacity)
    if bins and sum(p[2] for p in bins[-1]) < capacity:
        bins[-1:] = cut_to_powers(bins[-1])
    return whole + bins


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE, end: int = END, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    Columns: doc_id, start, length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))
        ids, starts = _encoder(definition.value).encode(filled(table["text"]), end)
        return_memory()
        lengths = np.diff(starts)
        sequences = pack_lengths(lengths.tolist(), capacity)
        rows = np.array([(*p, n) for n, s in enumerate(sequences) for p in s], np.int64).reshape(-1, 4)
        document, start, length, number = rows.T
        before = np.cumsum(length) - length
        first = np.r_[True, number[1:] != number[:-1]]
        octets = ids.astype("<u4").tobytes()
        begin = 4 * (starts[document] + start)
        return pa.table(
            {
                "doc_id": table["doc_id"].take(pa.array(document)),
                "start": start,
                "length": length,
                "ids": pa.array([octets[a:b] for a, b in zip(begin.tolist(), (begin + 4 * length).tolist())], pa.binary()),
                "doc_tokens": lengths[document],
                "sequence_id": (key[0].as_py() << 32) + number,
                "offset": before - before[first][np.cumsum(first) - 1],
            }
        )

    schema = (
        f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    groups = in_blocks(docs.select("doc_id", "text"), "packed_with", count_blocks(docs, group_bytes))
    return groups.groupBy("packed_with").applyInArrow(lambda k, t: pack(k, t.select(["doc_id", "text"])), schema)
