"""Raw exports as tables with typed columns.

A column's type must fit all of its cells, so it is settled over the whole table before
anything is written: whole numbers, other numbers, or text.  The written table is read back,
and a table in which typing lost a cell is reported as an error.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civiclake.operators.filters import all_null
from civiclake.plans.market import header_line
from civiclake.plans.quality import infer_types
from civiclake.session import scratch_path
from civiclake.sources.tables import SOURCES, read_text, source_columns


def content_rows(text: DataFrame) -> DataFrame:
    """The source fields of ``text`` without blank lines and repeated header lines."""
    columns = source_columns(text)
    return text.where(~all_null(columns) & ~header_line(text)).select(*[F.col(f"`{c}`") for c in columns])


def column_ranges(table: DataFrame) -> DataFrame:
    """Per column: its type, rows, non-null cells, and the least and greatest number."""

    def described(field) -> F.Column:
        cell = F.col(f"`{field.name}`")
        number = F.lit(None) if isinstance(field.dataType, StringType) else cell
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count(F.lit(1)).alias("rows"),
            F.count(cell).alias("non_null"),
            F.min(number).cast("double").alias("min_value"),
            F.max(number).cast("double").alias("max_value"),
        )

    return table.agg(F.array(*map(described, table.schema.fields)).alias("c")).select(F.inline("c"))


def write_typed_table(text: DataFrame, path: str) -> DataFrame:
    """Write ``text`` with typed columns, replacing the table at ``path``; its column ranges.

    Fails if a cell that had a value has none in the written table.
    """
    inferred = {r.column_name: r for r in infer_types({"": text}).collect()}
    typed = [F.col(f"`{c}`").cast(found.inferred_type).alias(c) for c, found in inferred.items()]
    typed_rows = text.select(*typed)
    typed_rows.write.mode("overwrite").parquet(path)
    ranges = column_ranges(text.sparkSession.read.schema(typed_rows.schema).parquet(path)).collect()
    lost = [r.column_name for r in ranges if r.non_null != inferred[r.column_name].non_null]
    if lost:
        raise ValueError(f"typing lost cells of {lost} in {path}")
    return text.sparkSession.createDataFrame(
        ranges, "column_name string, column_type string, rows bigint, non_null bigint, min_value double, max_value double"
    )


def write_typed_tables(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write every table under ``root`` with typed columns; one row per table and column."""
    reports = [
        write_typed_table(content_rows(text), f"{root.rstrip('/')}/{name}").select(F.lit(name).alias("table_name"), "*")
        for name, text in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- queries


def bronze_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every export written with typed columns, with each column's type and range as read back."""
    return write_typed_tables({name: read_text(spark, root, name) for name in SOURCES}, scratch_path(spark, "typed"))
