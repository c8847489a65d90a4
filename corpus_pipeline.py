"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept: documents of poor quality go, then lines
that stand in many documents, then near-duplicates; the sources left are mixed to their
target weights, and the mix is packed.  ``run`` writes every stage's result as Parquet and
reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import line_dedup, mixing, packing, quality, queries, simhash
from civiclake.llm.text import free_name
from civiclake.session import materialize, scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts; it learns from the labels in ``sf_dir``."""
    return quality.good_documents(docs, queries.quality_network(spark, sf_dir))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines found in ten or more documents; ``n_chars`` follows the text."""
    kept = line_dedup.dedup_lines(docs).select(docs.columns)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    plan = mixing.mixing_plan(materialize(mixing.document_sizes(docs)))
    return mixing.repeat_documents(docs, free_name(docs.columns, "copies"), plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences with their token ids."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near-dedup", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; the result is the last stage's."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
