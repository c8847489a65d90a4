"""Connected components by alternating star contractions.

An edge list is rewritten until every node points straight at the smallest node of its
component.  A large-star step links each node's larger neighbours to its smallest
neighbour; a small-star step does the same with the smaller ones.  The number of rounds
grows with the logarithm of a component's length, so long chains need few.  The edge
list never grows and is checkpointed every round: a lost executor replays one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.session import materialize


def _star(pairs: DataFrame) -> DataFrame:
    """Link every ``_v`` of a node ``_u``, and ``_u`` itself, to the smallest of them all."""
    least = pairs.groupBy("_u").agg(F.min("_v").alias("_m"))
    return pairs.join(least, "_u").select("_u", "_v", F.least("_u", "_m").alias("_m"))


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over (larger ``_u``, smaller ``_v``) edges."""
    both = edges.union(edges.select(F.col("_v").alias("_u"), F.col("_u").alias("_v")))
    large = _star(both).where("_v > _u and _v != _m").select(F.col("_v").alias("_u"), F.col("_m").alias("_v"))
    small = _star(large.distinct())
    return (
        small.select(F.explode(F.array("_u", "_v")).alias("_u"), F.col("_m").alias("_v"))
        .where("_u != _v")
        .distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an edge other than the smallest of its component.

    ``component`` is the smallest node reachable.  Both columns have the same ordered
    type; edges with nulls and edges from a node to itself link nothing.
    """
    edges = materialize(
        edges.select(F.greatest(left, right).alias("_u"), F.least(left, right).alias("_v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("_u") != F.col("_v")))
        .distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("_u", "_v"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("_u").alias("node"), F.col("_v").alias("component"))
        seen = state
        edges = materialize(_round(edges))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(``left``, component, component_size) for every left node of ``edges``.

    ``component`` is the smallest left id connected to the node through any chain of
    shared right nodes; ``component_size`` counts the left nodes in it.  ``edges`` holds
    (left, right) pairs without nulls.  The left nodes of a right node are linked to the
    smallest of them, not to each other.
    """
    pairs = edges.select(F.col(left).alias("_l"), F.col(right).alias("_r"))
    least = pairs.groupBy("_r").agg(F.min("_l").alias("_first"))
    linked = connected_components(pairs.join(least, "_r"), "_l", "_first")
    labels = (
        pairs.select("_l")
        .distinct()
        .join(linked, F.col("_l") == F.col("node"), "left")
        .select("_l", F.coalesce("component", "_l").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(F.col("_l").alias(left), "component", "component_size")
