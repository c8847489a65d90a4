"""Spelling variants: rare words one edit away from a much more frequent word.

Words become vectors of letter counts.  One inserted or deleted letter changes a vector by
1 and a replaced letter by 2 (L1 distance), so near words are found by range searches in
k-d trees over the vectors: words of each length are searched for words of the same length
and of one letter more.  Every tree splits on "has letter x at least n times"; a branch is
left out when its box is farther away than the range.  For words whose vectors are close,
the order of the letters decides.

A vector is held as a 64-bit number: letters share 32 counters (a to z have one each), and
each counter has one bit for "at least once" and one for "at least twice".  The number of
differing bits never exceeds the L1 distance, so no near word is missed.

The upper levels of a large tree deal its words out to tasks; a word is also sent to each
neighbouring box that its range touches.

Defined results for odd rows: null texts have no words, and null words don't count; rows
with null or equal ids count like any others; an empty table gives no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10  # how much more frequent the right form is
BOX_WORDS = 1 << 15
LEAF_WORDS = 8
PAIRS_AT_ONCE = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case; other letters stay as they are."""
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, UPPER, LOWER))


def long_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, word): each run of at least ``min_letters`` letters in ``text``, A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def letter_counts(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector of every word, and the words' code points one after the other."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    length = pc.utf8_length(words).to_numpy().astype(np.int64)
    cell = np.repeat(np.arange(len(length)) * 32, length) + codes % 32
    counts = np.bincount(cell, minlength=32 * len(length)).reshape(-1, 32)
    bits = np.concatenate([counts >= 1, counts >= 2], axis=1)
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel(), codes


def grow_tree(vectors: np.ndarray, leaf_words: int = LEAF_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A k-d tree over ``vectors``, each node split on the bit that halves it best.

    Returns the order of the vectors in the leaves, each node's split bit (64 in a leaf), the
    first child (the second follows it), and where each node begins and ends in the order.
    """
    order = np.arange(len(vectors))
    split, child, span = [], [], [(0, len(vectors))]
    for begin, end in span:  # grows as nodes are split
        part = order[begin:end]
        bit = 64
        if len(part) > leaf_words:
            octets = vectors[part].view(np.uint8).reshape(-1, 8)
            ones = np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
            best = int(np.argmin(np.abs(2 * ones - len(part))))
            bit = best if 0 < ones[best] < len(part) else 64
        split.append(bit)
        child.append(len(span))
        if bit < 64:
            high = (vectors[part] >> np.uint64(bit) & np.uint64(1)).astype(bool)
            order[begin:end] = np.concatenate([part[~high], part[high]])
            middle = begin + int((~high).sum())
            span += [(begin, middle), (middle, end)]
    return order, np.array(split), np.array(child), np.array(span).reshape(-1, 2)


def search_tree(vectors: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, vector) positions of all that differ in at most ``reach`` bits."""
    if not len(vectors):
        return
    order, split, child, span = grow_tree(vectors)
    for start in range(0, len(queries), PAIRS_AT_ONCE >> 6):
        query = np.arange(start, min(start + (PAIRS_AT_ONCE >> 6), len(queries)))
        node, away = np.zeros(len(query), np.int64), np.zeros(len(query), np.int8)
        while len(query):
            inner = split[node] < 64
            yield from _in_leaves(vectors, queries, reach, order, span, query[~inner], node[~inner])
            query, node, away = query[inner], node[inner], away[inner]
            side = (queries[query] >> split[node].astype(np.uint64) & np.uint64(1)).astype(np.int64)
            cross = away < reach  # the box on the other side is one step farther away
            query, away = np.concatenate([query, query[cross]]), np.concatenate([away, away[cross] + 1])
            node = np.concatenate([child[node] + side, (child[node] + 1 - side)[cross]])


def _in_leaves(vectors, queries, reach, order, span, query, node) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of the queries with the close vectors of the leaves they have reached."""
    begin, end = span[node].T
    ends = np.cumsum(end - begin)
    done = 0
    while done < len(query):
        base = ends[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(ends, base + PAIRS_AT_ONCE, "right")))
        width = (end - begin)[done:stop]
        left = np.repeat(query[done:stop], width)
        shift = begin[done:stop] - (ends[done:stop] - width - base)
        right = order[np.repeat(shift, width) + np.arange(len(left))]
        near = np.bitwise_count(queries[left] ^ vectors[right]) <= reach
        yield left[near], right[near]
        done = stop


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced or, where ``long`` is wider, one added letter."""
    width = short.shape[1]
    same = short == long[:, :width]
    if long.shape[1] == width:
        return same.sum(1) == width - 1
    before = np.logical_and.accumulate(same, axis=1).sum(1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= width


def near_in_box(table: pa.Table) -> pa.Table:
    """Near pairs of one box: its words among each other, and with the visitors.

    Visitors of the box's own word length come from neighbouring boxes; those with one letter
    less look for words with a letter added.
    """
    words = table["word"].combine_chunks().cast(pa.string())
    length = table["length"][0].as_py()
    size = pc.utf8_length(words).to_numpy()
    visits = table["visits"].to_numpy()
    vectors, codes = letter_counts(words)
    first = np.cumsum(size) - size
    home = np.flatnonzero(~visits)
    found = []
    for width, reach in ((length, 2), (length - 1, 1)):
        guest = np.flatnonzero(size == width)
        own = codes[first[home][:, None] + np.arange(length)]
        other = codes[first[guest][:, None] + np.arange(width)]
        for left, right in search_tree(vectors[home], vectors[guest], reach):
            near = one_edit_apart(other[left], own[right])
            left, right = guest[left[near]], home[right[near]]
            found.append(np.stack([left, right])[:, visits[left] | (left < right)])  # at home, both find each other
    left, right = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
    n = table["n"].combine_chunks()
    return pa.table({"word": words.take(left), "n": n.take(left), "other": words.take(right), "other_n": n.take(right)})


def _boxes(coded: DataFrame, box_words: int) -> dict[int, list[int]]:
    """For each word length, the bits that the upper levels of its tree split on.

    All nodes of a level split on the same bit, chosen among those nearest to halving the
    words; the counts cover all words.
    """
    ones = [F.sum(F.shiftrightunsigned("vector", bit).bitwiseAND(F.lit(1))).alias(f"b{bit}") for bit in range(64)]
    large = coded.groupBy("length").agg(F.count("*").alias("n"), *ones).where(F.col("n") > box_words)
    splits = {}
    for row in large.collect():
        even = sorted(range(64), key=lambda bit: abs(2 * row[f"b{bit}"] - row["n"]))
        splits[row["length"]] = even[: ceil(log2(row["n"] / box_words))]
    return splits


def _reached(vectors: np.ndarray, bits: list[int], reach: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Every vector's own box, and those at most ``reach`` bits away: one array for each way to change bits."""
    box = np.zeros(len(vectors), np.int64)
    for i, bit in enumerate(bits):
        box |= (vectors >> np.uint64(bit) & np.uint64(1)).astype(np.int64) << i
    changes = [sum(1 << i for i in some) for n in range(1, reach + 1) for some in combinations(range(len(bits)), n)]
    return box, [box ^ change for change in changes]


def near_words(counted: DataFrame, box_words: int = BOX_WORDS) -> DataFrame:
    """(word, n, other, other_n) for all pairs of ``counted`` words one edit apart, each once."""

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].cast(pa.string())
            vectors, _ = letter_counts(words)
            columns = [batch["word"], batch["n"], pc.utf8_length(words), pa.array(vectors.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "length", "vector"])

    coded = materialize(counted.mapInArrow(code, "word string, n bigint, length int, vector bigint"))
    splits = _boxes(coded, box_words)

    def sent(batch: pa.RecordBatch, rows: np.ndarray, length: int, box: np.ndarray, visits: bool) -> pa.RecordBatch:
        part = batch.select(["word", "n"]).take(pa.array(rows))
        columns = [np.full(len(rows), length, np.int32), box, np.full(len(rows), visits)]
        return pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns)], ["word", "n", "length", "box", "visits"])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, vectors = batch["length"].to_numpy(), batch["vector"].to_numpy().view(np.uint64)
            for width in np.unique(length).tolist():
                at = np.flatnonzero(length == width)
                home, near = _reached(vectors[at], splits.get(width, []), 2)
                yield sent(batch, at, width, home, False)
                for box in near:  # of two boxes, the words of the lower one visit the other
                    yield sent(batch, at[box > home], width, box[box > home], True)
                home, near = _reached(vectors[at], splits.get(width + 1, []), 1)
                for box in (home, *near):
                    yield sent(batch, at, width + 1, box, True)

    dealt = coded.mapInArrow(deal, "word string, n bigint, length int, box bigint, visits boolean")
    return dealt.groupBy("length", "box").applyInArrow(near_in_box, "word string, n bigint, other string, other_n bigint")


def follow_forms(forms: DataFrame, most: int, ratio: int = RATIO) -> DataFrame:
    """``forms`` with ``root``: the last word reached from ``word`` by going from form to form.

    Every step leads to a word at least ``ratio`` times as frequent, so ``most``, the highest
    count, limits their number; each join doubles the steps taken.
    """
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    steps = int(log10(max(most, 1)) / log10(ratio)) + 1
    for _ in range(ceil(log2(steps + 1))):
        onward = roots.where("word != root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(
            roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        )
    return forms.join(roots, "word")


def spelling_variants(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO, box_words: int = BOX_WORDS
) -> DataFrame:
    """Every distinct ``word`` with the more frequent word that it is probably meant to be.

    ``words`` has one row per occurrence; shorter and rarer words are left out.  Returns
    ``word``, its count ``n``, ``n_near`` (words one edit apart), ``form`` (the most frequent
    of them, if at least ``ratio`` times as frequent; ties go to the first in code-point
    order), its count ``form_n``, and ``root``.
    """
    counted = materialize(
        words.where(F.char_length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    pairs = near_words(counted, box_words)
    both = pairs.select(
        F.explode(
            F.array(
                F.struct("word", F.col("other"), F.col("other_n")),
                F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")),
            )
        ).alias("pair")
    ).select("pair.*")
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("least"), "other")).alias("best")
    )
    frequent = -F.col("best.least") >= ratio * F.col("n")
    forms = materialize(
        counted.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.other")).alias("form"),
            F.when(frequent, -F.col("best.least")).alias("form_n"),
        )
    )
    most = forms.agg(F.max("n")).first()[0] or 0
    return follow_forms(forms, most, ratio)
