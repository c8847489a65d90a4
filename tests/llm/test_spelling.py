"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civiclake.llm import spelling

ALPHABET = "abcdeéÀ"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def changed(rng: random.Random, word: str) -> str:
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", rng.choice(ALPHABET), word[at] + rng.choice(ALPHABET)]) + word[at + 1 :]


@pytest.fixture(scope="module")
def counts() -> Counter:
    """Made-up words, each with misspelt forms, and forms of those."""
    rng = random.Random(2)
    counts = Counter()
    for _ in range(60):
        word, n = "".join(rng.choices(ALPHABET, k=rng.randint(6, 11))), 300
        while n:
            counts[word] += n
            for _ in range(4):
                counts[changed(rng, word)] += n // 12 or 1
            word, n = changed(rng, word), n // 11
    return counts


@pytest.mark.parametrize("box_words", [1 << 15, 20])
def test_variants_equal_all_pairs(spark, counts, box_words):
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int")
    words = rows.selectExpr("word", "explode(sequence(1, n))").select("word")
    found = {r.word: r for r in spelling.spelling_variants(words, box_words=box_words).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert found.keys() == kept.keys()
    forms = {}
    for word, n in kept.items():
        near = [w for w in kept if one_edit(word, w)]
        best = min(near, key=lambda w: (-kept[w], w), default=None)
        forms[word] = best if best and kept[best] >= 10 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word])
        assert found[word].form_n == kept.get(forms[word])
    for word in kept:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert any(found[w].root != forms[w] for w in kept if forms[w])


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Éclairs ÉCLAIRS eclairs2eclairs short", None, "", "l'anticonstitutionnellement", "x" * 50_000]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    found = sorted(r.word for r in spelling.long_words(docs).collect())
    assert found == sorted(["Éclairs", "Éclairs", "eclairs", "eclairs", "anticonstitutionnellement", "x" * 50_000])
    nothing = docs.limit(0).selectExpr("text as word")
    assert spelling.spelling_variants(nothing).count() == 0


def test_tree_search_finds_all_vectors_in_range():
    rng = np.random.default_rng(3)
    words = pa.array(["".join(rng.choice(list(ALPHABET), 8)) for _ in range(2000)])
    vectors, _ = spelling.letter_counts(words)
    apart = np.bitwise_count(vectors[:300, None] ^ vectors)
    for reach in (1, 2):
        pairs = {(int(a), int(b)) for x in spelling.search_tree(vectors, vectors[:300], reach) for a, b in zip(*x)}
        assert pairs == set(zip(*map(np.ndarray.tolist, np.nonzero(apart <= reach))))
