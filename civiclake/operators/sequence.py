"""Previous and next rows within a key, without ordering a whole key in one task.

A window partitioned by the key alone would sort every row of a key in one
task; a key holding a large share of the data would then run on one core.
Here the rows are range-partitioned by (key, order), which splits a large
key over several partitions.  The neighbour of a row is found inside its
(partition, key) slice, and for the first (or last) row of a slice it is the
boundary row of the previous (or next) slice of the same key, taken from a
small table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.joins import join_null_safe
from civiclake.session import materialize


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    direction: str = "previous",
    prefix: str = "prev_",
) -> DataFrame:
    """Add, for each row, the values of ``cols`` in the previous (or next) row of
    its key under ``order``, as ``prefix + col``, and ``prefix + "exists"``.

    ``order`` must make rows of a key distinct (ties are broken arbitrarily).
    """
    keys, order, cols = list(keys), list(order), list(cols)
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The slice number is fixed in a checkpointed copy: range bounds come from a
    # sample, and every later step must see each row in the same slice.
    sliced = materialize(df.repartitionByRange(parts, *keys, *order).withColumn("_p", F.spark_partition_id()))
    previous = direction == "previous"
    w = Window.partitionBy("_p", *keys).orderBy(*order)
    w_edge = Window.partitionBy("_p", *keys).orderBy(
        *[F.col(c).asc() if previous else F.col(c).desc() for c in order]
    )
    pick = F.lag if previous else F.lead
    inner = sliced.select(
        "*",
        *[pick(c).over(w).alias(f"_in_{c}") for c in cols],
        (F.row_number().over(w_edge) == 1).alias("_edge"),
    )
    row = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order])
    bounds = sliced.groupBy("_p", *keys).agg((F.max(row) if previous else F.min(row)).alias("_b"))
    sw = Window.partitionBy(*keys).orderBy("_p")
    across = bounds.select(
        "_p", *keys, (F.lag("_b") if previous else F.lead("_b")).over(sw).alias("_nb")
    )
    joined = join_null_safe(inner, across, ["_p", *keys], "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col("_edge"), F.col(f"_nb.{c}")).otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}")
            for c in cols
        ],
        F.when(F.col("_edge"), F.col("_nb").isNotNull()).otherwise(F.lit(True)).alias(f"{prefix}exists"),
    )
    return out


def numbered(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``df`` with each row's place in ``order``, from 0 without gaps, sorted over all tasks."""
    placed = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id())
    )
    tasks = placed.groupBy("_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    # One row per task: the rows before it, less its first place.
    before = F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows") - F.col("_first")
    shifts = tasks.select("_task", before.alias("_shift"))
    return placed.join(shifts, "_task").select(*df.columns, (F.col("_place") + F.col("_shift")).alias(name))
