"""Distinct sales and parcels over any range of deliveries, from small stored summaries.

A delivery is what landed within one half-year.  Its summary holds two HyperLogLog sketches
of fixed size, which can be united: the sales of several deliveries are then counted once,
without reading a line again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.values import utc_date
from civiclake.operators.filters import all_null
from civiclake.plans.market import half_year, header_line
from civiclake.plans.refresh import in_batch, landing_batches
from civiclake.session import scratch_path
from civiclake.sources import store
from civiclake.sources.tables import SALES, read_text, source_columns

SKETCH_BITS = 14  # 16,384 registers: a standard error of 0.8 %
COUNTED = {"sales": "id_mutation", "parcels": "id_parcelle"}
SUMMARY_SCHEMA = "half date, sales binary, parcels binary"


def summarise(lines: DataFrame) -> DataFrame:
    """One row of sketches per half-year of delivery."""
    kept = lines.where(~all_null(source_columns(lines)) & ~header_line(lines))
    sketches = [F.hll_sketch_agg(c, SKETCH_BITS).alias(name) for name, c in COUNTED.items()]
    return kept.groupBy(half_year(utc_date("landed_at")).alias("half")).agg(*sketches)


def add_delivery(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Add landed lines to the stored summaries; lines added before change nothing."""
    stored = store.read_current(spark, root)
    new = summarise(lines)
    united = [F.hll_union_agg(name).alias(name) for name in COUNTED]
    store.write_next(new if stored is None else stored.union(new).groupBy("half").agg(*united), root)


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """The estimated number of distinct sales and parcels from every delivery to every later one."""
    halves = [F.lit(r.half) for r in summaries.select("half").orderBy("half").collect()]
    starts = F.filter(F.array(*halves).cast("array<date>"), lambda start: start <= F.col("half"))
    so_far = Window.partitionBy("from_half").orderBy("half").rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.hll_sketch_estimate(F.hll_union_agg(name).over(so_far)).alias(f"{name}_approx") for name in COUNTED]
    return summaries.withColumn("from_half", F.explode(starts)).select("from_half", F.col("half").alias("to_half"), *counts)


# ---------------------------------------------------------------- queries


def distinct_counts_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    raw, summaries = read_text(spark, root, SALES), scratch_path(spark, "deliveries")
    for start in landing_batches(raw):
        add_delivery(spark, raw.where(in_batch("year", start)), summaries)
    stored = store.read_current(spark, summaries)
    return distinct_counts(spark.createDataFrame([], SUMMARY_SCHEMA) if stored is None else stored)
