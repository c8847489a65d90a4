"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

The rows of a group (a language, say) are the leaves of a tree, in the order of their ids.
At every level each node meets the others of its run of ``fanout`` siblings in an equijoin
on computed sibling indices, and the first node of a run emits the parent.  The groups'
own digests are the leaves of one more tree, whose root stands for the whole table.

A row's proof lists its siblings' digests from the leaf up to the root, so anyone who
holds the row, the proof and the root can tell whether the row is unchanged, without the
rest of the table.

Digests are SHA-256, and a parent hashes its children's digests as lower-case hex text.  A
last run may be shorter, even a single node; a group of one row has that row's digest.

Defined results for odd rows: null cells have digests of their own, apart from those of
empty text; a null group is a group, before all others; rows with null or equal ids are
ordered by their digests, nulls first; an empty table gives no rows and has no root.
Columns may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.session import materialize

FANOUT = 8
DIGEST_BYTES = 32
NOTHING = b""


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (hex text) of a row's cells, each with its length so that none run together."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _sibling_indices(at: Column, fanout: int) -> Column:
    """Indices that the other nodes of a run have, whether or not the last run fills them."""
    if fanout == 2:
        return F.array(at.bitwiseXOR(F.lit(1)))
    slot = at % fanout
    return F.transform(F.sequence(F.lit(1), F.lit(fanout - 1)), lambda shift: at - slot + (slot + shift) % fanout)


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with ``siblings``: the digests of the rest of their run, left to right."""
    sent = (
        nodes.where("size > 1")
        .select("tree", F.explode(_sibling_indices(F.col("at"), fanout)).alias("at"), (F.col("at") % fanout).alias("slot"), "digest")
        .groupBy("tree", "at")
        .agg(F.expr("listagg(digest) within group (order by slot)").alias("siblings"))
    )
    return nodes.join(sent, ["tree", "at"], "left").withColumn("siblings", F.coalesce("siblings", F.lit(NOTHING)))


def _parents(level: DataFrame, fanout: int) -> DataFrame:
    """The nodes above ``level``, each emitted by the first node of its run."""
    return level.where((F.col("at") % fanout == 0) & (F.col("size") > 1)).select(
        "tree",
        F.floor(F.col("at") / fanout).alias("at"),
        F.ceil(F.col("size") / fanout).alias("size"),
        F.unhex(F.sha2(F.concat(_text(F.col("digest")), _text(F.col("siblings"))), 256)).alias("digest"),
    )


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their place in their tree (``at``) and the tree's number of leaves.

    Leaves are sorted over all tasks.  A small table with one row per tree and task tells how
    many leaves of a tree lie before those of a task, so a large tree needs no task of its own.
    """
    order = ["tree", "key", "digest"]
    placed = materialize(
        leaves.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("task", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id())
    )
    spans = placed.groupBy("tree", "task").agg(F.min("place").alias("start"), F.count("*").alias("leaves"))
    shifts = spans.selectExpr(
        "tree",
        "task",
        "start - sum(leaves) over (partition by tree order by task) + leaves as shift",
        "sum(leaves) over (partition by tree) as size",
    )
    return placed.join(shifts, ["tree", "task"]).withColumn("at", F.col("place") - F.col("shift"))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of the trees over numbered ``leaves``, each written with its siblings."""
    size = leaves.agg(F.max("size")).first()[0] or 0
    levels = [materialize(_with_siblings(leaves, fanout))] if size else []
    while size > 1:
        levels.append(materialize(_with_siblings(_parents(levels[-1], fanout), fanout)))
        size = -(-size // fanout)
    return levels


def _tops(levels: Sequence[DataFrame]) -> DataFrame:
    """The digest of every tree, found on the level where it has a single node."""
    tops = [level.where("size = 1").select("tree", "digest") for level in levels]
    whole = tops[0]
    for part in tops[1:]:
        whole = whole.union(part)
    return whole


def _with_steps(levels: Sequence[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves with the ``steps`` of their proofs; ``above`` has those of every tree's top."""
    found = None
    for level in reversed(levels):
        top = level.where("size = 1").join(above, "tree")
        if found is not None:
            carried = [c for c in above.columns if c != "tree"]
            parents = found.select("tree", F.col("at").alias("parent"), *carried)
            step = F.struct((F.col("at") % fanout).cast("int").alias("slot"), "siblings")
            lower = level.where("size > 1").withColumn("parent", F.floor(F.col("at") / fanout)).join(parents, ["tree", "parent"])
            lower = lower.withColumn("steps", F.concat(F.array(step), "steps"))
            top = lower.select(top.columns).union(top)
        found = top
    return found


def with_proofs(rows: DataFrame, group: str, key: str, digest: str, name: str = "proof", fanout: int = FANOUT) -> DataFrame:
    """``rows`` with a struct ``name``: their group's ``subroot``, the table's ``root`` and ``steps``.

    ``digest`` holds each row's hex digest.  A step has the row's ``slot`` in its run and the
    digests of its ``siblings`` there, one after the other.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        tree.alias("tree"),
        F.col(f"`{key}`").alias("key"),
        F.unhex(f"`{digest}`").alias("digest"),
    )
    levels = _levels(_numbered(materialize(leaves)), fanout)
    if not levels:
        kind = "struct<subroot: string, root: string, steps: array<struct<slot: int, siblings: binary>>>"
        return rows.withColumn(name, F.lit(None).cast(kind))
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    upper = _levels(_numbered(materialize(subroots)), fanout)
    end = _tops(upper).select(
        "tree", F.col("digest").alias("root"), F.array().cast("array<struct<slot: int, siblings: binary>>").alias("steps")
    )
    above = _with_steps(upper, end, fanout).select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "steps")
    proof = F.struct(_text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"), "steps")
    return _with_steps(levels, materialize(above), fanout).select("row.*", proof.alias(name))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up."""
    joined = F.aggregate(steps, F.lit(NOTHING), lambda found, step: F.concat(found, step["siblings"]))
    return F.sha2(_text(joined), 256)


def folded_root(digest: Column, steps: Column) -> Column:
    """The root that follows from a row's digest and its proof.

    It equals the table's root only if the row has the digest that the manifest holds.
    """

    def parent(node: Column, step: Column) -> Column:
        before = step["slot"] * DIGEST_BYTES
        left = F.substring(step["siblings"], F.lit(1), before)
        right = F.substring(step["siblings"], before + 1, F.octet_length(step["siblings"]))
        return F.sha2(F.concat(_text(left), node, _text(right)), 256)

    return F.aggregate(steps, digest, parent)
