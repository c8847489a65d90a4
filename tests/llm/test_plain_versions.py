"""Corpus jobs against plain Python versions of their rules."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from civiclake.llm import mixing, secrets, simhash

SPACE = "\x20\x09-\x0d"
KEYWORD = "(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
ALONE = {  # pattern, group that must be long enough, its shortest length
    "assign": (KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def test_secrets_that_stand_alone_equal_plain_matches(spark):
    # Random pieces made up for the test; none is a real credential.
    rng = random.Random(8)
    pieces = ["password", "PassWD", "token", "api_key", "ApiKey", "secret", "AKIA", "\"", "'", " ", "  ", ":", "=", "\n", "é", "😀", "ſecret", "toKen"]
    texts: list[str | None] = [None, ""]
    for _ in range(600):
        words = [rng.choice(pieces) if rng.random() < 0.75 else "".join(rng.choices("0123abcdefXZ+/", k=rng.randint(5, 20))) for _ in range(40)]
        words += ["".join(rng.choices(alphabet, k=rng.randint(12, 22))) for alphabet in ("ABC123", "0123456789abcdef")]
        rng.shuffle(words)
        texts.append("".join(words))
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = dict(found.select("doc_id", secrets.listed("base")).collect())
    seen = set()
    for i, text in enumerate(texts):
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least)) in enumerate(ALONE.items())
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        ]
        seen |= {order for _, order, _ in spans}
        assert got[i] == ",".join(name for *_, name in sorted(spans)), text
    assert seen == {0, 1, 2}


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share all words by weight; what sources cannot take goes to the others, until all fit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, left, full = {}, float(sum(sizes.values())), set()
    while True:
        free = [n for n in names if n not in full]
        level = left / sum(weights[n] for n in free)
        over = [n for n in free if level * weights[n] > 3 * sizes[n]]
        if not over:
            return targets | {n: level * weights[n] for n in free}
        for n in over:
            targets[n] = 3.0 * sizes[n]
            left -= targets[n]
            full.add(n)


@pytest.mark.parametrize("seed", range(3))
def test_mix_shares_words_as_repeated_sharing_does(spark, seed):
    rng = random.Random(seed)
    sources = [None, "", "Z", "a", "b", "é", "news", "web"]
    share = [rng.random() ** 3 + 0.01 for _ in sources]
    rows = [(i, rng.choices(sources, share)[0], "word " * rng.randint(0, 60)) for i in range(3000)]
    sizes: dict[str | None, int] = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    sized = mixing.document_sizes(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    expected = plain_targets(sizes)
    found = mixing.with_copies(sized, mixing.mixing_plan(sized), "mix").select("source", "size", "mix.*").collect()
    taken = dict.fromkeys(sizes, 0)
    for row in found:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert 0 <= row.copies <= 3
        taken[row.source] += row.copies * row.size
    assert len(found) == len(rows)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 0.01 * target + 30


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(f"[^{SPACE}]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_count_of_bits(spark):
    rng = random.Random(5)
    words = ["Été", "İ", "THE", "the", "a b", "x", "y", "z", " ", "😀"]
    texts = [None, "", " \t\n", "One", "one two", "a a a a a", "A\x0bB\x0cC"]
    texts += [rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(300)]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r.fingerprint % 2**64 for r in found.collect()}
    assert got == {i: plain_fingerprint(text) for i, text in enumerate(texts)}
