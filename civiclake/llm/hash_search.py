"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation is learned on a sample so that the signs of the rotated components lose little
of the distances (iterative quantisation); several rotations give ``BITS`` bits.  A code is
split into ``PARTS`` substrings, and each block of vectors has an index per substring.  Two
codes within ``radius`` bits differ in at most radius // PARTS bits of some substring, so
looking up all substring values that near retrieves every code within the radius.  The
codes within it are ranked by the distance of their original vectors.

The radius is learned too: it covers the true neighbours of most sampled vectors.  The
sample's neighbours are farther away than those in the whole table, so this errs on the
wide side.  Where a block holds fewer than k codes within the radius, its k nearest codes
are ranked instead.  The sample has at most ``SAMPLE`` vectors; every vector is indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from civiclake.llm.vectors import best_matches, sample_vectors, usable_vectors

BITS = 512
PARTS = BITS // 8
SAMPLE = 4096
COVERED = 0.98
NEAR = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)).astype(np.uint8)


@dataclass
class Coder:
    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of ``PARTS`` bytes per vector."""
        return np.packbits((vectors - self.centre) @ self.rotation >= 0, axis=1)


def learn_rotation(centred: np.ndarray, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """A rotation whose components lie near their signs, improved from a random one."""
    width = centred.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
    for _ in range(rounds):
        signs = np.where(centred @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(centred.T @ signs)
        rotation = left @ right
    return rotation


def learn_coder(sample: np.ndarray, k: int, seed: int = 0) -> Coder:
    rng, centre = np.random.default_rng(seed), sample.mean(0)
    rotations, width = [], 0
    while width < BITS:
        rotations.append(learn_rotation(sample - centre, rng))
        width += sample.shape[1]
    coder = Coder(centre, np.concatenate(rotations, 1)[:, :BITS], BITS)
    codes, off = coder.codes(sample).view(np.uint64), []
    for i in range(min(len(sample), 256)):
        nearest = np.argsort(np.linalg.norm(sample - sample[i], axis=1))[1 : k + 1]
        off.append(np.bitwise_count(codes[nearest] ^ codes[i]).sum(1))
    if len(sample) > k:
        coder.radius = int(np.quantile(np.concatenate(off), COVERED))
    return coder


class SubstringIndex:
    """Looks up a block's codes by the values of their substrings.

    Sets of codes have one bit per code.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.words = np.ascontiguousarray(codes.view(np.uint64).T)
        self.whole = np.packbits(np.ones(len(codes), bool))
        self.reached: dict[tuple[int, int], np.ndarray] = {}

    def near(self, part: int, off: int) -> np.ndarray:
        """For each value of a substring, the set of codes that have one at most ``off`` bits away."""
        if (part, off) not in self.reached:
            near = np.take(NEAR <= off, self.codes[:, part].astype(np.intp), axis=1, mode="clip")
            self.reached[part, off] = np.packbits(near, axis=1)
        return self.reached[part, off]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros_like(self.whole)
        for part, value in enumerate(code.tolist()):
            found |= self.near(part, radius // PARTS)[value]
            if np.array_equal(found, self.whole):
                break
        found = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        return found[self.distances(code, found) <= radius]

    def distances(self, code: np.ndarray, places: np.ndarray) -> np.ndarray:
        off = np.zeros(len(places), np.int64)
        for words, own in zip(self.words, code.view(np.uint64)):
            off += np.bitwise_count(words[places] ^ own)
        return off


def nearest_vectors(table: DataFrame, asks: Column, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest found and their distances."""
    vectors = usable_vectors(table)
    vectors = vectors.where("exists(embedding, x -> x != 0)")
    sample = sample_vectors(vectors, SAMPLE)
    coder = learn_coder(sample, k) if len(sample) else None

    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray) -> list:
        index, found = SubstringIndex(coder.codes(candidates)), []
        for query_id, query, code in zip(query_ids, queries, coder.codes(queries)):
            places = index.within(code, coder.radius)
            places = places[ids[places] != query_id]
            if len(places) < k:
                others = np.flatnonzero(ids != query_id)
                apart = index.distances(code, others)
                places = others[apart <= np.sort(apart)[: k][-1]] if len(others) else others
            distance = np.sqrt(((candidates[places] - query) ** 2).sum(1))
            best = np.lexsort((ids[places], distance))[:k]
            found.append((places[best], distance[best]))
        return found

    return best_matches(vectors, asks, search, k, "double", highest=False)
