"""Deterministic deduplication: keep-first, latest version and content copies.

``keep_first`` ranks rows inside each key with ``row_number`` and keeps the
first.  Spark plans a partial window group limit in front of the shuffle, so
each task already reduces every key - a hot or null key included - to one row
before data moves; the reducer then sees at most one row per key per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.schema import q
from civiclake.sources.tables import source_columns


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``; null keys form one group."""
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_version(df: DataFrame, key: str, ts: str = "landed_at", tie: str = "line_no") -> DataFrame:
    """One row per non-null key: greatest ``ts``, then greatest ``tie``."""
    return keep_first(df.where(q(key).isNotNull()), [key], [F.col(ts).desc(), F.col(tie).desc()])


def distinct_lines(df: DataFrame, line: str = "line_no") -> DataFrame:
    """One row per line number; rows that share a line number are whole copies."""
    return df.dropDuplicates([line])


def content_dedup(df: DataFrame, fields: Iterable[str] | None = None, line: str = "line_no") -> DataFrame:
    """One row per group of rows with equal source fields (nulls equal).

    Keeps the row with the smallest line number, unchanged, and adds
    ``copies``, the number of distinct line numbers in the group.  Fields are
    compared exactly.  Partial aggregation reduces every group to one row per
    task before the shuffle, so a group holding a large share of the rows
    (blank lines, a bulk export) does not load one reducer.
    """
    fields = list(fields) if fields is not None else source_columns(df)
    key = F.struct(*[q(c) for c in fields])
    per_line = df.dropDuplicates([line])
    grouped = per_line.groupBy(key.alias("_k")).agg(
        F.min(F.struct(F.col(line), *[q(c) for c in df.columns if c != line])).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    cols = [F.col(f"_first.`{c}`").alias(c) for c in df.columns]
    return grouped.select(*cols, "copies")

