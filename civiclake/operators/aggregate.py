"""Exact ranks and medians within groups, without gathering a group in one task.

A group can hold a large share of the data (one bulk sale holds a tenth of
the register), so neither a window over a whole group nor an in-memory
percentile buffer per group is safe.  Instead:

1. rows are collapsed to distinct (group, value) pairs with their
   multiplicity (partial aggregation before the shuffle);
2. those pairs are range-partitioned by (group, value), which splits a large
   group over several partitions;
3. inside each (partition, group) slice - never larger than one partition - a
   window gives the running count of smaller values;
4. a small table of slice totals (one row per partition and group) gives each
   slice the count of the group's values in earlier partitions.

``below`` (rows of the group with a smaller value) is then exact, and ranks,
group sizes and medians follow from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.joins import join_null_safe
from civiclake.session import materialize


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct (keys, value) pairs with their multiplicity ``_n`` (null values left out)."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def ranked_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per distinct (keys, value): ``_n`` rows, ``_below`` rows with a smaller value
    and ``_group_n`` rows in the group (null values are not counted)."""
    keys = list(keys)
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vc = value_counts(df, keys, value)
    # The slice number is fixed in a checkpointed copy: range bounds come from a
    # sample, and every later step must see each row in the same slice.
    sliced = materialize(vc.repartitionByRange(parts, *keys, value).withColumn("_p", F.spark_partition_id()))
    slice_w = Window.partitionBy("_p", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum("_n").over(slice_w), F.lit(0)))
    totals = sliced.groupBy("_p", *keys).agg(F.sum("_n").alias("_s"))
    before_w = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    group_w = Window.partitionBy(*keys)
    offsets = totals.select(
        "_p",
        *keys,
        F.coalesce(F.sum("_s").over(before_w), F.lit(0)).alias("_offset"),
        F.sum("_s").over(group_w).alias("_group_n"),
    )
    return join_null_safe(local, offsets, ["_p", *keys], "inner").select(
        *keys,
        value,
        "_n",
        (F.col("_offset") + F.col("_local")).alias("_below"),
        "_group_n",
    )


def with_rank(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``rank_asc`` (1 + rows of the group with a smaller value) and ``group_size``."""
    ranks = ranked_values(df, keys, value)
    joined = join_null_safe(df, ranks.drop("_n"), [*keys, value], "left")
    return (
        joined.withColumn("rank_asc", (F.col("_below") + 1).cast("int"))
        .withColumnRenamed("_group_n", "group_size")
        .drop("_below")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two
    middle values for an even count.  Groups with no non-null value are absent."""
    ranks = ranked_values(df, keys, value)
    n = F.col("_group_n")
    lo_rank = F.floor((n + 1) / 2)
    hi_rank = F.floor(n / 2) + 1

    def covers(k: Column) -> Column:
        return (F.col("_below") < k) & (k <= F.col("_below") + F.col("_n"))

    picked = ranks.where(covers(lo_rank) | covers(hi_rank))
    return picked.groupBy(*keys).agg(
        ((F.max(F.when(covers(lo_rank), F.col(value))) + F.max(F.when(covers(hi_rank), F.col(value)))) / 2)
        .cast("double")
        .alias(name)
    )
