"""Manifests against a plain Merkle tree built in memory."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from civiclake.llm import merkle

SCHEMA = "doc_id long, text string, lang string, tree string, digest string, proof int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def framed(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[list[str]]]]:
    """The root, and every leaf's siblings on each level."""
    proofs, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(owner):
            run = at - at % fanout
            proofs[leaf].append([nodes[i] for i in range(run, min(run + fanout, len(nodes))) if i != at])
            owner[leaf] = at // fanout
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def table():
    rng = random.Random(1)
    langs = [None, *"a" * 3, *(["b"] * 150), *(["é"] * 65), "z", "", ""]
    rows = [(i, rng.choice([None, "", "text é", f"t{i}"]), lang, "x", "y", 1) for i, lang in enumerate(langs)]
    return [*rows, rows[20], (None, None, "b", None, None, None), (None, "t", "b", None, None, None)]


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_manifest_equals_a_plain_tree(spark, table, fanout):
    rows = spark.createDataFrame(table, SCHEMA).withColumn("digest", merkle.record_digest([F.col("doc_id"), F.col("text")]))
    found = merkle.with_proofs(rows, "lang", "doc_id", "digest", "evidence", fanout)
    steps = F.col("evidence.steps")
    found = found.select(
        *rows.columns,
        "evidence.subroot",
        "evidence.root",
        merkle.proof_digest(steps).alias("all"),
        merkle.folded_root(F.col("digest"), steps).alias("same"),
        merkle.folded_root(F.lit(digest("other")), steps).alias("changed"),
    ).collect()
    leaves = {}
    for doc_id, text, lang, *_ in table:
        key = (doc_id is not None, doc_id or 0, digest(framed(doc_id), framed(text)))
        leaves.setdefault((lang is not None, (lang or "").encode()), []).append(key)
    groups = sorted(leaves)
    trees = [climb([leaf for *_, leaf in sorted(leaves[g])], fanout) for g in groups]
    root, upper = climb([subroot for subroot, _ in trees], fanout)
    expected = sorted(
        (leaf, subroot, root, digest(*[d for step in proof + above for d in step]))
        for g, (subroot, proofs), above in zip(groups, trees, upper)
        for (*_, leaf), proof in zip(sorted(leaves[g]), proofs)
    )
    assert sorted((r.digest, r.subroot, r.root, r["all"]) for r in found) == expected
    assert all(r.same == root != r.changed for r in found)
    assert {(r.tree, r.proof) for r in found} == {("x", 1), (None, None)}


def test_cells_do_not_run_together(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("abc", ""), ("abc", None)], "x string, y string")
    assert rows.select(merkle.record_digest([F.col("x"), F.col("y")]).alias("d")).distinct().count() == 4


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "t", "a", None, digest("t"), None)], SCHEMA)
    proof = merkle.with_proofs(one, "lang", "doc_id", "digest", "evidence").first().evidence
    assert (proof.subroot, proof.root, proof.steps) == (digest("t"), digest("t"), [])
    assert merkle.with_proofs(one.limit(0), "lang", "doc_id", "digest", "evidence").count() == 0
