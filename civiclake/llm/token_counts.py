"""Numbers of tokens of whole texts, without keeping the tokens.

Texts are encoded in Arrow functions, many at a time.  Batches hold about equal numbers of
bytes, however long their texts are: a long text is cut into sections where no piece of the
tokenizer can span the cut, and the sections' counts are added up.

Defined results for odd rows: a null or empty text has no tokens; rows with null or equal
ids are counted one by one; an empty table gives no rows.  A text without any safe place to
cut it, such as one endless word, is encoded whole.  Other columns are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from civiclake.llm.text import filled, in_chunks

SECTION_BYTES = 1 << 16
BATCH_BYTES = 1 << 20
SPACE = "▁"  # stands for a blank in the pieces of a vocabulary


class TokenCounter:
    """Counts tokens as the tokenizer of a SentencePiece model would find them."""

    def __init__(self, model: bytes):
        self.tokenizer = SentencePieceProcessor(model_proto=model)
        pieces = map(self.tokenizer.id_to_piece, range(self.tokenizer.get_piece_size()))
        # A blank always begins a piece, and every text starts with one that the tokenizer adds.
        starts_pieces = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        adds_blank = self.tokenizer.encode("a", out_type=str)[0].startswith(SPACE)
        keeps_text = self.tokenizer.normalize("ﬁ  ´ ") == f"{SPACE}ﬁ{SPACE * 2}´{SPACE}"
        self.can_cut = starts_pieces and adds_blank and keeps_text

    def sections(self, text: str, size: int) -> Iterator[str]:
        """Parts of ``text`` whose tokens are together those of the text.

        A cut takes the place of a blank after a word: the tokenizer puts one in front of the
        next section.
        """
        start = 0
        while self.can_cut and len(text) - start > size:
            cut = text.find(" ", start + size)
            while cut > 0 and text[cut - 1] in (" ", SPACE):
                cut = text.find(" ", cut + 1)
            if cut < 0 or cut + 1 == len(text):
                break
            yield text[start:cut]
            start = cut + 1
        yield text[start:] if start else text

    def count(self, texts: list[str], section: int = SECTION_BYTES, batch: int = BATCH_BYTES) -> np.ndarray:
        """The number of tokens of every text."""
        found = np.zeros(len(texts), np.int64)
        held, owners, size = [], [], 0

        def encode() -> None:
            lengths = [len(ids) for ids in self.tokenizer.encode(held, num_threads=1)]
            np.add.at(found, owners, lengths)

        for i, text in enumerate(texts):
            for part in self.sections(text, section):
                held.append(part)
                owners.append(i)
                size += len(part)
                if size >= batch:
                    encode()
                    held, owners, size = [], [], 0
        if held:
            encode()
        return found


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def with_token_counts(docs: DataFrame, model: bytes, name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in column ``name``, without the text."""
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_chunks(batches, 8 * BATCH_BYTES):
            lengths = _counter(model).count(filled(table["text"]).to_pylist())
            columns = [table[f.name].combine_chunks() for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lengths)], [*(f.name for f in kept), name])

    return docs.select(*[F.col(f"`{f.name}`") for f in kept], "text").mapInArrow(
        counted, StructType([*kept, StructField(name, LongType())])
    )
