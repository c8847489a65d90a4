"""Documents dealt out to blocks of similar size, each small enough for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def count_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks needed for the texts of ``docs`` at ``block_bytes`` each, at least one."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + total // block_bytes


def in_blocks(docs: DataFrame, name: str, n_blocks: int) -> DataFrame:
    """``docs`` with a block number from the hash of ``doc_id`` and text, the same in every run.

    The text spreads rows without an id, or with the same one, over all blocks.
    """
    return docs.withColumn(name, F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)))
