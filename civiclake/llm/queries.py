"""Each corpus job applied to the ``documents``, ``labels`` or ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import (
    hash_search,
    interpolation,
    line_dedup,
    mixing,
    packing,
    pivot_search,
    quality,
    secrets,
    simhash,
    token_counts,
)
from civiclake.session import materialize
from civiclake.sources.tables import table_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def fifth(remainder: int) -> Column:
    """Whether ``doc_id`` falls into this one of five parts by its checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == remainder, F.lit(False))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    pieces = packing.pack_documents(read(spark, root, "documents"), tokenizer_file())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, learned from all but one fifth of them."""
    docs = read(spark, root, "documents").select("doc_id", "text", (~fifth(1)).alias("trains"))
    scored = interpolation.score_texts(docs, "trains")
    return scored.select("doc_id", fifth(1).alias("held_out"), *scored.columns[1:])


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds credentials, alone or with parts that complete them."""
    found = secrets.find_secrets(read(spark, root, "documents"))
    return found.select(
        "doc_id",
        *(secrets.count_of("base", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.listed("base"), 256).alias("base_sha256"),
        secrets.listed("spans").alias("spans"),
    )


def largest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others."""
    return pivot_search.largest_products(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return hash_search.nearest_vectors(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_network(spark: SparkSession, root: str) -> quality.ByteNetwork:
    """Trained on the labelled documents outside the held-out fifth."""
    return quality.train(read(spark, root, "documents"), read(spark, root, "labels"), ~fifth(0))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality, and the decision it leads to."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = quality.with_scores(docs, quality_network(spark, root), "score")
    good = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scored.select("doc_id", fifth(0).alias("held_out"), "score", good.alias("predicted"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of sources weighted 5, 2, 1, ..."""
    sized = materialize(mixing.document_sizes(read(spark, root, "documents")))
    mix = mixing.with_copies(sized, mixing.mixing_plan(sized), "mix")
    return mix.select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("size")).alias("taken")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and the digest of its text without common lines."""
    kept = line_dedup.dedup_lines(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, root: str, max_tokens: int = 4096) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of ``max_tokens``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read(spark, root, "documents").select("doc_id", size.alias("n_bytes"), "text")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        counted = token_counts.with_token_counts(docs, file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
