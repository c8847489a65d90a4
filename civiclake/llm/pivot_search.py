"""Exact search for the largest inner products, with candidates ruled out by pivots.

Vectors are compared as integers, floor(256 * x).  The distances of every vector to a few
pivots are known; for a query q and a vector c the largest |d(q, p) - d(c, p)| over the
pivots p is a lower bound of their distance, and so (|q|^2 + |c|^2 - bound^2) / 2 is an
upper bound of their inner product.  Candidates are evaluated from the highest bound down,
until no bound reaches the k-th best product found.

The pivots are ``N_PIVOTS`` vectors far from each other, picked from a sample of
``SAMPLE`` vectors; they affect the speed, never the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from civiclake.llm.vectors import best_matches, sample_vectors, usable_vectors

SCALE = 256
N_PIVOTS = 32
SAMPLE = 1024
AT_ONCE = 512


def as_integers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors).astype(np.int64)


def choose_pivots(sample: np.ndarray, n: int = N_PIVOTS) -> np.ndarray:
    """``n`` vectors, each the farthest from those chosen before it."""
    sample = as_integers(sample).astype(float)
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One row of distances per pivot."""
    return np.stack([np.linalg.norm(vectors - p, axis=1) for p in pivots])


def top_products(
    query: np.ndarray, to_pivots: np.ndarray, vectors: np.ndarray, table: np.ndarray, squares: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of the ``k`` best ``allowed`` vectors; ties go to the smaller place."""
    apart = np.abs(table - to_pivots[:, None]).max(0)
    square = float(query @ query)
    bound = (square + squares - apart**2) / 2
    bound += 1e-9 * (square + squares) + 1e-6  # for rounding in the distances
    bound[~allowed] = -np.inf
    order = np.argsort(-bound)[: int(allowed.sum())]
    places, products = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(order), AT_ONCE):
        if len(products) == k and bound[order[start]] < products[-1]:
            break
        part = order[start : start + AT_ONCE]
        places, products = np.append(places, part), np.append(products, vectors[part] @ query)
        best = np.lexsort((places, -products))[:k]
        places, products = places[best], products[best]
    return places, products


def largest_products(table: DataFrame, asks: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` largest integer inner products per query."""
    vectors = usable_vectors(table)
    sample = sample_vectors(vectors, SAMPLE)
    pivots = choose_pivots(sample) if len(sample) else sample

    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray) -> list:
        queries, candidates = as_integers(queries), as_integers(candidates)
        asked, known = pivot_distances(queries, pivots), pivot_distances(candidates, pivots)
        squares = (candidates**2).sum(1).astype(float)
        return [
            top_products(q, asked[:, i], candidates, known, squares, ids != query_ids[i], k)
            for i, q in enumerate(queries)
        ]

    return best_matches(vectors, asks, search, k, "bigint", highest=True)
