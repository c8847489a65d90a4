"""Search a query set against all vectors of a table, block by block.

Vectors are dealt into blocks by the hash of their id.  Every block of queries meets every
block of vectors once, in a task that holds just these two, and reports each query's best;
the best of all blocks are then ranked.  No task or driver holds all queries or vectors.

Defined results for odd rows: rows with a null id, a null vector, or a vector with null or
non-finite components take no part, nor do vectors of another length than most; rows that
share a ``vec_id`` count once, with the smallest vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.session import materialize

VECTORS_A_BLOCK = 8192
QUERIES_A_BLOCK = 2048

# (query ids, query vectors, ids, vectors) -> for each query, places and scores of its best
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of the rows that take part."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = table.select("vec_id", vector.alias("embedding")).where(F.col("vec_id").isNotNull() & finite)
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def _packed(rows: DataFrame, block: str, n_blocks: int, prefix: str) -> DataFrame:
    """One row per block with its ids and vectors as bytes."""

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        vectors = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.r_[True, np.diff(ids[order]) > 0]]
        return pa.table(
            {
                block: pa.array([key[0].as_py()], pa.int64()),
                f"{prefix}ids": pa.array([ids[order].tobytes()], pa.binary()),
                f"{prefix}vectors": pa.array([vectors[order].tobytes()], pa.binary()),
            }
        )

    return (
        rows.withColumn(block, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
        .groupBy(block)
        .applyInArrow(pack, f"{block} bigint, {prefix}ids binary, {prefix}vectors binary")
    )


def best_matches(vectors: DataFrame, asks: Column, search: Search, k: int, score: str, highest: bool) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` best of all vectors for each row that ``asks``.

    ``score`` names the score's SQL type; equal scores go to the smaller ``vec_id``.
    """
    n_blocks = 1 + vectors.count() // VECTORS_A_BLOCK
    queries = vectors.where(asks)
    n_query_blocks = 1 + queries.count() // QUERIES_A_BLOCK
    asked = _packed(queries, "query_block", n_query_blocks, "query_").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<bigint>"))
    )
    kind = pa.int64() if score == "bigint" else pa.float64()

    def matched(row: dict) -> pa.RecordBatch:
        query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
        left = np.frombuffer(row["query_vectors"]).reshape(len(query_ids), -1)
        right = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
        found = search(query_ids, left, ids, right)
        sizes = [len(places) for places, _ in found]
        places, scores = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_pydict(
            {"query_id": np.repeat(query_ids, sizes), "vec_id": ids[places], "score": pa.array(scores, kind)}
        )

    def search_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield matched(batch.slice(i, 1).to_pylist()[0])

    # Spark takes packed rows for small ones: it would broadcast them all, hence the hint, and
    # search them in few tasks, hence their number.  A pair is searched as the join makes it:
    # sorting the pairs would write every block many times.
    matches = (
        materialize(_packed(vectors, "block", n_blocks, ""))
        .repartition(n_blocks, "block")
        .join(asked.repartition(n_blocks, "block").hint("merge"), "block")
        .mapInArrow(search_pairs, f"query_id bigint, vec_id bigint, score {score}")
    )
    by_score = F.desc("score") if highest else F.asc("score")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(by_score, "vec_id"))
    return matches.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def sample_vectors(vectors: DataFrame, n: int) -> np.ndarray:
    """At most ``n`` vectors, chosen by the hash of their id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(n).toArrow()
    if not rows.num_rows:
        return np.empty((0, 0))
    return rows["embedding"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
