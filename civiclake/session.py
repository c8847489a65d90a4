"""Session helpers: checkpoint and scratch locations.

Iterative jobs cut their lineage with reliable checkpoints written under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if _is_local(spark):
        path = tempfile.mkdtemp(prefix="civiclake-checkpoint-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables written by a query run, beside the checkpoints."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/civiclake-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, large: bool = False) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where a plan reads the same intermediate result several times: the
    parsing work runs once, and a lost executor re-reads the copy instead of
    replaying the whole lineage.

    Spark guesses the copy's size from its compressed source files and may gather millions
    of its rows in the driver to broadcast them; ``large`` copies are joined by sorting.
    """
    checkpoint_dir(df.sparkSession)
    copy = df.checkpoint(eager=True)
    return copy.hint("merge") if large else copy


def free_disk(spark: SparkSession) -> None:
    """Let Spark delete shuffle files and checkpoints that no DataFrame refers to any more.

    Spark does that when the JVM collects garbage, which a driver with little to do may put
    off until the disks are full.  Call it between the large steps of a job; it takes two
    seconds, as Python tells the JVM only once a second what it has let go of.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)
    spark.sparkContext._jvm.System.gc()
