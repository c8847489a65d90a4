"""Token counts against the tokenizer's own result for whole texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from civiclake.llm.token_counts import TokenCounter, with_token_counts

PARTS = ["a", "word", "naïve", "İ", "▁", " ", "  ", "\n", "\t", " ", "。", "漢字", "🙂", "<s>", "</s>", "<0x0A>", "é́", "12", ".", "\x00"]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_sections_have_the_tokens_of_the_whole_text(model):
    counter, whole = TokenCounter(model), SentencePieceProcessor(model_proto=model)
    assert counter.can_cut
    rng = random.Random(5)
    texts = ["", " ", "   ", *["".join(rng.choices(PARTS, k=rng.randint(1, 120))) for _ in range(3000)]]
    assert counter.count(texts, section=5, batch=50).tolist() == [len(ids) for ids in whole.encode(texts)]
    assert max(len(list(counter.sections(t, 5))) for t in texts) > 5


def test_every_row_is_counted(spark, model):
    long = "some words of a very long text\n" * 20_000
    rows = [(1, None, "x"), (2, "", "x"), (2, "Two words", None), (None, long, "y"), (3, "endless" * 3000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = with_token_counts(docs, model, "tokens").collect()
    whole = SentencePieceProcessor(model_proto=model)
    assert [(r.doc_id, r.n_tokens, r.tokens) for r in found] == [(i, n, len(whole.encode(t or ""))) for i, t, n in rows]
    assert with_token_counts(docs.limit(0), model).count() == 0
