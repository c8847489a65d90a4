"""Score texts with a trigram model smoothed by deleted interpolation.

A word's probability mixes its relative frequency after the word before it, its relative
frequency in the corpus, and an even share for every word; that mixture is mixed again with
its relative frequency after the two words before it.  Each mixture depends on how often its
context was seen, in buckets of doubling frequency.  The weights of each bucket are learned
by expectation-maximisation on held-out counts: every training document in turn is scored
with its own words deleted from the counts.

Counts are never gathered in one place.  Documents are encoded in blocks; a block asks for
each of its distinct words and word pairs once, the requests are spread over shards by
hash, and a shard adds up the counts of all blocks and answers each in the order asked.  It
also says which pairs stand in several blocks: a triple can only do so if both of its pairs
do, so the blocks then ask for those triples and count all others themselves.  Only the
weights, the numbers of words, and tables of rounded probabilities whose size has a fixed
bound (``CELLS``) pass through the driver.

Defined results for odd rows: null and empty texts are one end token; rows with a null in
the training column only get scored; rows that share a ``doc_id`` are scored one by one;
without training documents all words are equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from civiclake.llm.encoding import by_shard, count_tokens, encode, pack, pack_rising, unpack, unpack_rising
from civiclake.session import free_disk, materialize

TOKENS_A_SHARD = 1_000_000
BUCKETS = 24
LEVELS = 64  # probabilities are rounded to half powers of two for learning weights
CELLS = BUCKETS * LEVELS * LEVELS
PRIOR = 5.0  # tokens' worth of even weights in each bucket

Grams = dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: hashes and counts


def _joined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Hashes of the sequences that two arrays of hashes form."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + then
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _before(values: np.ndarray, first: np.ndarray, at_start: int) -> np.ndarray:
    """The value of the token before each, and ``at_start`` for the first of a text."""
    return np.where(first, at_start, np.concatenate([[0], values[:-1]]))


@dataclass
class Block:
    """The tokens of a block; the end token stands before each text."""

    lengths: np.ndarray
    trains: np.ndarray
    tokens: np.ndarray
    first: np.ndarray  # whether a token is the first of its text
    words: np.ndarray
    n_words: int
    pairs: np.ndarray  # distinct pairs as word before * number of words + token
    pair: np.ndarray  # each token's place in ``pairs``

    @classmethod
    def of(cls, row: dict) -> Block:
        lengths = np.array(row["lengths"], np.int64)
        tokens = unpack(row["tokens"], np.uint32).astype(np.int64)
        words = unpack(row["words"], np.uint64) if "words" in row else np.empty(0, np.uint64)
        n_words = int(tokens.max()) + 1
        first = np.zeros(len(tokens), bool)
        first[np.cumsum(lengths) - lengths] = True
        pairs, pair = np.unique(_before(tokens, first, 0) * n_words + tokens, return_inverse=True)
        trains = np.repeat(np.array([bool(x) for x in row["trains"]]), lengths)
        return cls(lengths, trains, tokens, first, words, n_words, pairs, pair)

    def training_counts(self, place: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(place[self.trains], minlength=n)

    def pair_hashes(self) -> np.ndarray:
        before, token = np.divmod(self.pairs, self.n_words)
        return _joined(self.words[before], self.words[token])

    def words_and_pairs(self) -> Grams:
        return {
            1: (self.words, self.training_counts(self.tokens, self.n_words)),
            2: (self.pair_hashes(), self.training_counts(self.pair, len(self.pairs))),
        }

    @cached_property
    def triples(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct triples as place of the pair before * number of words + token, and each token's place in them.

        The first token of a text has no pair before it; a place after the last pair stands for that.
        """
        return np.unique(_before(self.pair, self.first, len(self.pairs)) * self.n_words + self.tokens, return_inverse=True)

    def own_counts(self, place: np.ndarray, n: int) -> np.ndarray:
        """How often each token's word (pair, triple) stands in its own document."""
        document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        _, own, times = np.unique(document * n + place, return_inverse=True, return_counts=True)
        return times[own]


def _shared_triples(block: Block, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's place among the triples, the triples' own counts, and those that other blocks may have too."""
    triples, place = block.triples
    ends = np.empty(len(triples), np.int64)
    ends[place] = block.pair
    begins = triples // block.n_words
    return place, block.training_counts(place, len(triples)), np.flatnonzero(np.append(shared, False)[begins] & shared[ends])


def _triple_hashes(block: Block, places: np.ndarray) -> np.ndarray:
    begins, token = np.divmod(block.triples[0][places], block.n_words)
    return _joined(block.pair_hashes()[begins], block.words[token])


def _triples_to_ask(row: dict) -> Grams:
    block = Block.of(row)
    _, counts, asked = _shared_triples(block, unpack(row["shared"], np.bool_))
    return {3: (_triple_hashes(block, asked), counts[asked])}


def total_counts(blocks: DataFrame, n_shards: int, wanted: Callable[[dict], Grams]) -> DataFrame:
    """The answers to every block: block, shard, n (words in a sequence), totals, shared.

    ``wanted`` names what a block asks for.  ``shared`` marks what several blocks asked for.
    ``n_types`` is the number of a shard's training words, given on one row of each shard.
    """

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            rows = []
            for n, (keys, counts) in wanted(row).items():
                order, at = by_shard(keys, n_shards)
                keys, counts = keys[order], counts[order].astype(np.uint32)
                for s in np.flatnonzero(np.diff(at)).tolist():
                    part = slice(at[s], at[s + 1])
                    rows.append({"block": row["block"], "shard": s, "n": n, "keys": pack_rising(keys[part]), "counts": pack(counts[part])})
            kinds = {"block": pa.int64(), "shard": pa.int64(), "n": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    def answer(table: pa.Table) -> pa.Table:
        out = []
        for n in pc.unique(table["n"]).to_pylist():
            asked = table.filter(pc.equal(table["n"], n))
            parts = [unpack_rising(x) for x in asked["keys"].to_pylist()]
            counts = np.concatenate([unpack(x, np.uint32) for x in asked["counts"].to_pylist()])
            distinct, place, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
            totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
            types = int((totals > 0).sum()) if n == 1 else 0
            for block, shard, part in zip(asked["block"].to_pylist(), asked["shard"].to_pylist(), np.split(place, np.cumsum([len(x) for x in parts])[:-1])):
                out.append({"block": block, "shard": shard, "n": n, "totals": pack(totals[part]), "shared": pack(times[part] > 1), "n_types": types})
                types = 0
        kinds = {"block": pa.int64(), "shard": pa.int64(), "n": pa.int32(), "totals": pa.binary(), "shared": pa.binary(), "n_types": pa.int64()}
        return pa.Table.from_pylist(out, pa.schema(kinds))

    asked = blocks.mapInArrow(ask, "block bigint, shard bigint, n int, keys binary, counts binary")
    schema = "block bigint, shard bigint, n int, totals binary, shared binary, n_types bigint"
    answers = materialize(asked.groupBy("shard").applyInArrow(answer, schema))
    free_disk(blocks.sparkSession)  # of the requests, which take ten times the room of the answers
    return answers


def _in_order_asked(answers: pa.Table, n: int, keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals and shared marks for the keys that a block asked for."""
    answers = answers.filter(pc.equal(answers["n"], n)).sort_by("shard")
    order, found = by_shard(keys, n_shards)[0], []
    for name, kind in (("totals", np.int64), ("shared", np.bool_)):
        values = np.empty(len(keys), kind)
        values[order] = np.concatenate([np.empty(0, kind), *(unpack(x, kind) for x in answers[name].to_pylist())])
        found.append(values)
    return found[0], found[1]


def _bucket(times_seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(times_seen + 1.0)), BUCKETS - 1).astype(np.int64)


def _level(share: np.ndarray) -> np.ndarray:
    """0 for nothing seen, else 1 and up for each halving of the share's square."""
    rounded = 1 - np.round(2 * np.log2(np.where(share > 0, share, 1)))
    return np.where(share > 0, np.clip(rounded, 1, LEVELS - 1), 0).astype(np.int64)


def _cells(context: np.ndarray, longer: np.ndarray, shorter: np.ndarray) -> dict[str, np.ndarray]:
    """Cells (bucket of the context, levels of two probabilities) and the tokens in each."""
    cells, times = np.unique((_bucket(context) * LEVELS + _level(longer)) * LEVELS + _level(shorter), return_counts=True)
    return {"cells": cells, "times": times}


def learn_weights(cells: np.ndarray, times: np.ndarray, n_types: int | None, rounds: int = 50) -> np.ndarray:
    """Weights of the longer and the shorter context for each bucket, by expectation-maximisation.

    With ``n_types``, a third weight is that of an even share for every word.
    """
    bucket, longer, shorter = cells // LEVELS**2, cells // LEVELS % LEVELS, cells % LEVELS
    share = [np.where(x > 0, 2.0 ** ((1 - x) / 2), 0) for x in (longer, shorter)]
    if n_types is not None:
        share.append(np.full(len(cells), 1 / (n_types + 1)))
    parts, n = np.stack(share, 1), len(share)
    weights = np.full((BUCKETS, n), 1 / n)
    for _ in range(rounds):
        mixed = weights[bucket] * parts
        owed = mixed * (times / mixed.sum(1))[:, None]
        weights = np.stack([np.bincount(bucket, owed[:, k], BUCKETS) for k in range(n)], 1) + PRIOR / n
        weights[0, 0] = 0  # nothing follows a context that was never seen
        weights /= weights.sum(1, keepdims=True)
    return weights


def _gathered_weights(blocks: DataFrame, n_types: int | None) -> np.ndarray:
    cell = F.explode(F.arrays_zip("cells", "times")).alias("cell")
    table = blocks.select(cell).groupBy("cell.cells").agg(F.sum("cell.times").alias("times")).toArrow().sort_by("cells")
    return learn_weights(table["cells"].to_numpy(), table["times"].to_numpy(), n_types)


@dataclass
class Seen:
    """How often each token, its pair and its contexts were seen, and the tokens among which they were."""

    word: np.ndarray
    pair: np.ndarray
    word_before: np.ndarray
    pair_before: np.ndarray
    n_tokens: np.ndarray | int

    @classmethod
    def of(cls, block: Block, row: dict, n_tokens: int, held_out: bool) -> Seen:
        """With ``held_out``, for training tokens only, and without those of the token's own document."""
        words, pairs = (unpack(row[c], np.int64) for c in ("word_totals", "pair_totals"))
        word, pair, end = words[block.tokens], pairs[block.pair], words[0]
        if held_out:
            word = word - block.own_counts(block.tokens, block.n_words)
            pair = pair - block.own_counts(block.pair, len(block.pairs))
            end, n_tokens = end - 1, n_tokens - np.repeat(block.lengths, block.lengths)[block.trains]
        found = (word, pair, _before(word, block.first, end), _before(pair, block.first, 0))
        return cls(*((x[block.trains] for x in found) if held_out else found), n_tokens)

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Relative frequencies after the word before, and in the corpus."""
        return self.pair / np.maximum(self.word_before, 1), self.word / np.maximum(self.n_tokens, 1)

    def mixed(self, weights: np.ndarray, n_types: int) -> np.ndarray:
        """Probability by the word before each token."""
        mix, (pair, word) = weights[_bucket(self.word_before)], self.shares()
        return mix[:, 0] * pair + mix[:, 1] * word + mix[:, 2] / (n_types + 1)


def _resolved(
    blocks: DataFrame, answers: DataFrame, resolve: Callable[[dict, pa.Table], dict], added: dict, dropped: tuple[str, ...] = ()
) -> DataFrame:
    """``blocks`` with the columns that ``resolve`` gives for a block and its answers."""
    kept = [f for f in blocks.schema.fields if f.name not in (*dropped, *added)]
    schema = StructType([*kept, *(StructField(k, v) for k, v in added.items())])

    def resolved(table: pa.Table, answers: pa.Table) -> pa.Table:
        columns = resolve(table.to_pylist()[0], answers)
        arrays = {
            k: pa.array([v], pa.binary() if isinstance(v, bytes) else pa.int64() if isinstance(v, int) else pa.list_(pa.int64()))
            for k, v in columns.items()
        }
        return pa.table({f.name: table[f.name] for f in kept} | {k: arrays[k] for k in added})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(resolved, schema)


CELL_COLUMNS = {"cells": ArrayType(LongType()), "times": ArrayType(LongType())}


def with_pairs(blocks: DataFrame, n_shards: int, n_tokens: int) -> DataFrame:
    """``blocks`` with the corpus's counts of their words and pairs, and the cells of held-out tokens."""

    def resolve(row: dict, answers: pa.Table) -> dict:
        block = Block.of(row)
        words, _ = _in_order_asked(answers, 1, block.words, n_shards)
        pairs, shared = _in_order_asked(answers, 2, block.pair_hashes(), n_shards)
        totals = {"word_totals": pack(words), "pair_totals": pack(pairs), "shared": pack(shared)}
        seen = Seen.of(block, totals, n_tokens, held_out=True)
        return totals | {"n_types": pc.sum(answers["n_types"]).as_py()} | _cells(seen.word_before, *seen.shares())

    added = dict.fromkeys(("word_totals", "pair_totals", "shared"), BinaryType()) | {"n_types": LongType()} | CELL_COLUMNS
    return _resolved(blocks, total_counts(blocks, n_shards, lambda row: Block.of(row).words_and_pairs()), resolve, added)


def with_triples(blocks: DataFrame, n_shards: int, n_tokens: int, n_types: int, weights: np.ndarray) -> DataFrame:
    """``blocks`` with the corpus's counts of their triples, and the cells of held-out tokens.

    The hashes of the words, which only served to ask for counts, are left out.
    """

    def resolve(row: dict, answers: pa.Table) -> dict:
        block = Block.of(row)
        place, totals, asked = _shared_triples(block, unpack(row["shared"], np.bool_))
        totals[asked] = _in_order_asked(answers, 3, _triple_hashes(block, asked), n_shards)[0]
        seen = Seen.of(block, row, n_tokens, held_out=True)
        triple = (totals[place] - block.own_counts(place, len(totals)))[block.trains]
        cells = _cells(seen.pair_before, triple / np.maximum(seen.pair_before, 1), seen.mixed(weights, n_types))
        return {"triple_totals": pack(totals), **cells}

    answers = total_counts(blocks, n_shards, _triples_to_ask)
    return _resolved(blocks, answers, resolve, {"triple_totals": BinaryType()} | CELL_COLUMNS, ("words", "shared", "n_types"))


def score_texts(docs: DataFrame, trains: str) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score of every document.

    The boolean column ``trains`` marks the documents to learn from.  ``base_score`` is the
    log10 probability under single-word counts raised by a half, ``score`` the model's.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    blocks = materialize(encode(docs.select("doc_id", "text", F.col(trains).alias("trains"))))
    n_shards = 1 + count_tokens(blocks) // TOKENS_A_SHARD
    learned = F.zip_with("lengths", "trains", lambda n, trains: F.when(trains, n).otherwise(0))
    n_tokens = blocks.agg(F.sum(F.aggregate(learned, F.lit(0).cast("long"), lambda n, x: n + x))).first()[0] or 0
    blocks = materialize(with_pairs(blocks, n_shards, n_tokens))
    free_disk(spark)
    n_types = blocks.agg(F.sum("n_types")).first()[0] or 0
    by_word = _gathered_weights(blocks, n_types)
    blocks = materialize(with_triples(blocks, n_shards, n_tokens, n_types, by_word))
    free_disk(spark)
    by_pair = _gathered_weights(blocks, None)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield scored(row, batch["doc_id"].type.value_type)

    def scored(row: dict, id_type: pa.DataType) -> pa.RecordBatch:
        block = Block.of(row)
        seen = Seen.of(block, row, n_tokens, held_out=False)
        triple = unpack(row["triple_totals"], np.int64)[block.triples[1]]
        mix = by_pair[_bucket(seen.pair_before)]
        likely = mix[:, 0] * triple / np.maximum(seen.pair_before, 1) + mix[:, 1] * seen.mixed(by_word, n_types)
        base = np.log10((seen.word + 0.5) / (n_tokens + 0.5 * (n_types + 1)))
        first = np.flatnonzero(block.first)
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array(row["doc_id"], id_type),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat((seen.word > 0).astype(np.int64), first),
                "train_tokens": np.full(len(first), n_tokens),
                "base_score": np.add.reduceat(base, first),
                "score": np.add.reduceat(np.log10(likely), first),
            }
        )

    schema = f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return blocks.mapInArrow(score, schema)
