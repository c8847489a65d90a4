"""Structured Streaming jobs over landed sales lines.

Landed lines arrive as Parquet files in a landing folder.  Each micro-batch is loaded like
any other delivery: its lines are compared with those that earlier batches loaded, and the
batch counts once it is committed.  The stream itself keeps no lines, so its state does not
grow with the register, and a line may first arrive however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.functions.values import month_start
from civiclake.plans.refresh import Summaries, load_sales_increment, read_batches, read_loaded_sales
from civiclake.session import scratch_path
from civiclake.sources.tables import SALES, table_path

MONTHLY_SCHEMA = "month date, arrondissement int, on_time bigint, late bigint"


def landed_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A stream of landed lines from the Parquet files under ``path``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def any_layout(path: str) -> str:
    """``path`` as a pattern that matches only itself.

    A stream takes a plain path for a folder; a pattern may also be a table of one file.
    """
    return f"{path[:-1]}[{path[-1]}]"


def monthly_counts(enriched: DataFrame) -> DataFrame:
    """(month, district) counts of on-time and late lines.

    The sale month is the event time.  A line is late when it lands after its month's
    closing time, 13 months after the month starts; late lines are counted apart and never
    change the on-time count of a closed month.
    """
    month = month_start("date_mutation")
    close_us = F.unix_date(F.add_months(month, 13)).cast("bigint") * F.lit(86_400_000_000)
    late = F.unix_micros("landed_at") > close_us
    return (
        enriched.where(F.col("date_mutation").isNotNull() & F.col("arrondissement").isNotNull())
        .select(month.alias("month"), "arrondissement", late.alias("_late"))
        .groupBy("month", "arrondissement")
        .agg(F.count_if(~F.col("_late")).alias("on_time"), F.count_if(F.col("_late")).alias("late"))
    )


def stream_to_silver(
    stream: DataFrame, silver_root: str, checkpoint: str, once: bool = True, summaries: Summaries | None = None
):
    """Load a stream of landed lines into the silver sales, each line once.

    A micro-batch that is delivered again after a restart finds its lines loaded.
    """

    def load(batch: DataFrame, _epoch: int) -> None:
        load_sales_increment(batch.sparkSession, batch, silver_root, summaries)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_monthly_counts(stream: DataFrame, silver_root: str, checkpoint: str, once: bool = True):
    """Load a stream into the silver sales, with the monthly counts of every batch."""
    return stream_to_silver(stream, silver_root, checkpoint, once, {"monthly_counts": monthly_counts})


def read_monthly_counts(spark: SparkSession, silver_root: str) -> DataFrame:
    """The counts of all loaded batches, added up."""
    counts = read_batches(spark, silver_root, "monthly_counts", MONTHLY_SCHEMA)
    return counts.groupBy("month", "arrondissement").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))


# ---------------------------------------------------------------- queries


def _sales_stream(spark: SparkSession, root: str) -> DataFrame:
    path = table_path(root, SALES)
    return landed_stream(spark, any_layout(path), spark.read.parquet(path).schema)


def sales_stream_silver(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "sales-stream")
    stream_to_silver(_sales_stream(spark, root), f"{base}/silver", f"{base}/checkpoint").awaitTermination()
    return read_loaded_sales(spark, f"{base}/silver")


def sales_stream_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "sales-monthly")
    stream_monthly_counts(_sales_stream(spark, root), f"{base}/silver", f"{base}/checkpoint").awaitTermination()
    return read_monthly_counts(spark, f"{base}/silver")
