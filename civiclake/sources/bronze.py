"""Bronze landing: every raw portal export as a comma-separated table of text.

Each export is read as text (``;`` first, ``,`` when the ``;`` header has a
single field), with quoted fields, doubled quotes and line breaks inside
quotes honoured, and written to its bronze folder, replacing what was there.
A first look at the lines tells whether any record goes over several of them;
if none does, large files are read in parts by many tasks.  Row counts are
observed while the data is written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civiclake.sources.csv import has_width, read_export, write_csv


def land_export(spark: SparkSession, path: str, target: str) -> tuple[int, int]:
    """Land one export; returns (data rows written, header fields)."""
    df = read_export(spark, path, has_width(2), multi_line=None)
    obs = Observation()
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), target)
    return int(obs.get["rows"]), len(df.columns)


def land_exports(spark: SparkSession, exports: Mapping[str, str], bronze_root: str) -> DataFrame:
    """Land every export under ``bronze_root/<name>``; one row per source.

    An unreadable export raises instead of being skipped.
    """
    rows = []
    for name, path in exports.items():
        n, width = land_export(spark, path, f"{bronze_root.rstrip('/')}/{name}")
        rows.append((name, n, width))
    return spark.createDataFrame(rows, "source string, rows bigint, columns int")
