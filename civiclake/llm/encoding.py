"""Documents encoded in blocks: words as numbers, with the hash of each distinct word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from civiclake.llm.text import filled, in_chunks, split_words

CHUNK_BYTES = 8 << 20
BLOCK_BITS = 23  # of a block's number within its partition
END_HASH = 0x2545F4914F6CDD1D  # stands for the end of a text, which is no word


def pack(numbers: np.ndarray) -> bytes:
    """Compressed bytes of ``numbers``, those of equal weight side by side."""
    octets = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize)
    return zstandard.compress(octets.T.tobytes(), 3)


def unpack(data: bytes, kind: type) -> np.ndarray:
    octets = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(octets.T).view(kind).ravel()


def pack_rising(keys: np.ndarray) -> bytes:
    """Rising unsigned 64-bit numbers as their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def encode(docs: DataFrame) -> DataFrame:
    """One row per block of documents.

    ``tokens`` (unsigned 32-bit) are the words of all its texts in lower case, each text
    followed by token 0; ``lengths`` counts each text's tokens; ``words`` (unsigned 64-bit)
    has the hash of every token.  Both are packed.  Columns other than ``text`` become arrays.  Write the
    result before using it twice: blocks are numbered as the rows come.
    """
    carried = [f for f in docs.schema.fields if f.name != "text"]

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << BLOCK_BITS
        for number, table in enumerate(in_chunks(batches, CHUNK_BYTES)):
            words, starts = split_words(pc.ascii_lower(filled(table["text"])))
            words = words.dictionary_encode()
            tokens = np.insert(words.indices.to_numpy().astype(np.uint32) + 1, starts[1:], 0)
            distinct = words.dictionary.cast(pa.large_binary()).to_pylist()
            hashes = np.array([END_HASH, *map(xxhash.xxh3_64_intdigest, distinct)], np.uint64)
            columns = {f.name: table[f.name].combine_chunks() for f in carried}
            whole = pa.array([0, len(starts) - 1], pa.int32())
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([first + number], pa.int64()),
                    **{k: pa.ListArray.from_arrays(whole, v) for k, v in columns.items()},
                    "lengths": [np.diff(starts) + 1],
                    "tokens": pa.array([pack(tokens)], pa.binary()),
                    "words": pa.array([pack(hashes)], pa.binary()),
                }
            )

    own = {"block": LongType(), "lengths": ArrayType(LongType()), "tokens": BinaryType(), "words": BinaryType()}
    own = [StructField(k, v) for k, v in own.items()]
    arrays = [StructField(f.name, ArrayType(f.dataType)) for f in carried]
    return docs.mapInArrow(encoded, StructType([own[0], *arrays, *own[1:]]))


def count_tokens(blocks: DataFrame) -> int:
    return blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x))).first()[0] or 0


def by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys of each shard, and where each shard begins."""
    shard = (keys % np.uint64(n_shards)).astype(np.int64)
    return np.lexsort((keys, shard)), np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=n_shards))])
