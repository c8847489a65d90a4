"""Score documents for quality with a small byte-level convolutional network in numpy.

The bytes of a text are embedded, and learned filters slide over overlapping windows of
``2 * STEP`` bytes from its first byte to its last.  Each filter's responses are
max-pooled within sections of ``SECTION`` windows; the sections' maxima are averaged over
the document and combined into one probability.  Long documents are thus judged by all
their sections, not by a prefix.

The network is trained on at most ``max_labelled`` labelled texts; one of more than
``PART`` characters counts as several, cut one after the other.  Scoring covers every
document whole, some sections at a time, so a very long text needs little memory.

Defined results for odd rows: a null text is scored, and teaches, like an empty one; rows
without a label, or with a label of a document that does not exist, teach nothing; without
any labelled document every text scores the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from civiclake.llm.text import filled, free_name, in_chunks

STEP = 8
SECTION = 64
EMBEDDED = 6
FILTERS = 32
SECTIONS_AT_ONCE = 2048
PART = 20_000
CHUNK_BYTES = 1 << 20
THRESHOLD = 0.3


@dataclass
class Layout:
    """The bytes of several texts in rows of ``STEP``, each text followed by a blank row."""

    rows: np.ndarray
    last: np.ndarray  # each text's blank row, where no window begins
    sections: np.ndarray  # first row of each section
    owner: np.ndarray  # text of each section


def lay_out(texts: pa.Array) -> Layout:
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    length = np.diff(offsets)
    n_rows = np.maximum(-(-length // STEP), 1) + 1
    start = np.cumsum(n_rows) - n_rows
    rows = np.zeros(int(n_rows.sum()) * STEP, np.uint8)
    for at, begin, n in zip((start * STEP).tolist(), offsets.tolist(), length.tolist()):
        rows[at : at + n] = data[begin : begin + n]
    n_sections = -(-(n_rows - 1) // SECTION)
    owner = np.repeat(np.arange(len(texts)), n_sections)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(n_sections) - n_sections, n_sections)
    return Layout(rows.reshape(-1, STEP), start + n_rows - 1, start[owner] + within * SECTION, owner)


class ByteNetwork:
    """Embedding, one convolution, max-pooled sections, and a logistic output."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).standard_normal
        width = STEP * EMBEDDED
        self.parts = {
            "embedding": draw((256, EMBEDDED)),
            "left": draw((width, FILTERS)) / np.sqrt(2 * width),
            "right": draw((width, FILTERS)) / np.sqrt(2 * width),
            "offset": np.zeros(FILTERS),
            "weights": np.zeros(FILTERS),
            "bias": np.zeros(1),
        }
        self.parts = {k: v.astype(np.float32) for k, v in self.parts.items()}

    def _pooled(self, at: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = self.parts
        embedded = p["embedding"][at.rows].reshape(len(at.rows), -1)
        response = embedded @ p["left"] + p["offset"]
        response[:-1] += embedded[1:] @ p["right"]
        np.maximum(response, 0, out=response)
        response[at.last] = 0
        return embedded, response, np.maximum.reduceat(response, at.sections)

    def _combined(self, at: Layout, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_sections = np.bincount(at.owner)
        first = np.cumsum(n_sections) - n_sections
        mean = np.add.reduceat(pooled, first) / n_sections[:, None].astype(np.float32)
        logit = mean @ self.parts["weights"] + self.parts["bias"]
        return n_sections, mean, 1 / (1 + np.exp(-np.clip(logit.astype(float), -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        at, pooled = lay_out(texts), []
        for first in range(0, len(at.sections), SECTIONS_AT_ONCE):
            sections = at.sections[first : first + SECTIONS_AT_ONCE + 1]
            begin, end = sections[0], sections[-1] if len(sections) > SECTIONS_AT_ONCE else len(at.rows)
            sections = sections[:SECTIONS_AT_ONCE] - begin
            last = at.last[slice(*np.searchsorted(at.last, (begin, end)))] - begin
            # The row after the last section completes its last window.
            response = self._pooled(Layout(at.rows[begin : end + 1], last, sections, at.owner))[1]
            pooled.append(np.maximum.reduceat(response[: end - begin], sections))
        return self._combined(at, np.concatenate(pooled))[2]

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, for every part."""
        at, p = lay_out(texts), self.parts
        embedded, response, pooled = self._pooled(at)
        n_sections, mean, score = self._combined(at, pooled)
        error = ((score - labels) / len(labels)).astype(np.float32)
        by_section = (error / n_sections)[at.owner, None] * p["weights"]
        size = np.diff(np.append(at.sections, len(response)))
        back = np.repeat(by_section, size, axis=0)
        back *= (response > 0) & (response == np.repeat(pooled, size, axis=0))
        into = back @ p["left"].T
        into[1:] += back[:-1] @ p["right"].T
        flat = into.reshape(-1, EMBEDDED)
        letters = at.rows.ravel()
        return {
            "embedding": np.stack([np.bincount(letters, x, 256) for x in flat.T], 1),
            "left": embedded.T @ back,
            "right": embedded[1:].T @ back[:-1],
            "offset": back.sum(0),
            "weights": mean.T @ error,
            "bias": error.sum(keepdims=True),
        }

    def fit(self, texts: pa.Array, labels: np.ndarray, updates: int, seed: int = 0, rate: float = 0.01) -> None:
        """Adam over shuffled batches of 32 documents, its steps shrinking to nothing."""
        rng, order, done = np.random.default_rng(seed), np.empty(0, np.int64), 0
        mean = {k: np.zeros_like(v) for k, v in self.parts.items()}
        square = {k: np.zeros_like(v) for k, v in self.parts.items()}
        while done < updates:
            if len(order) < 32:
                order = np.append(order, rng.permutation(len(texts)))
            batch, order = order[:32], order[32:]
            done += 1
            for k, g in self.gradient(texts.take(pa.array(batch)), labels[batch]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                step = mean[k] / (1 - 0.9**done) / (np.sqrt(square[k] / (1 - 0.99**done)) + 1e-8)
                self.parts[k] -= (rate * (1 - done / (updates + 1)) * step).astype(np.float32)


def train(
    docs: DataFrame,
    labels: DataFrame,
    teaches: Column,
    max_labelled: int = 3000,
    updates: int = 1000,
) -> ByteNetwork:
    """A network that tells ``labels.quality`` 1 from 0, learned from rows where ``teaches``.

    ``teaches`` is a condition on ``doc_id``.  The labelled rows are chosen by the hash of
    their id, so the same tables always give the same network.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .where(teaches & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
    )
    text = F.coalesce("text", F.lit(""))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)), F.lit(PART))
    parts = F.transform(starts, lambda start: F.substring(text, start, F.lit(PART)))
    order = ["doc_id", "quality", "text"]
    rows = (
        docs.join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", F.explode(parts).alias("text"))
        .orderBy(F.xxhash64(*order), *order)
        .limit(max_labelled)
        .toArrow()
        .sort_by([(c, "ascending") for c in order])
    )
    network = ByteNetwork()
    if rows.num_rows:
        network.fit(filled(rows["text"]), rows["quality"].to_numpy().astype(float), updates)
    return network


def with_scores(docs: DataFrame, network: ByteNetwork, name: str) -> DataFrame:
    """``docs`` with the probability of label 1 in the new column ``name``."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_chunks(batches, CHUNK_BYTES):
            table = table.append_column(name, pa.array(network.score(filled(table["text"])), pa.float64()))
            yield from table.combine_chunks().to_batches()

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def good_documents(docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose score reaches ``threshold``."""
    name = free_name(docs.columns, "score")
    return with_scores(docs, network, name).where(F.col(name) >= threshold).drop(name)
