"""Loading landed tables and turning their cells into nullable text.

A landed table holds the source fields of one portal export, every one as
text, plus two landing fields: ``line_no`` (line of the row in its export,
following file order) and ``landed_at`` (when the row reached the landing
zone).  Landed tables are stored as Parquet under one root folder, one
``<name>.parquet`` entry per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civiclake.functions.values import null_if_missing

# Fields added by the landing zone; every other column is a source field.
LANDING_FIELDS = ("line_no", "landed_at")

SALES = "dvf_mutations"
HOUSING = "logements_sociaux"
MIDDLE_SCHOOLS = "colleges"
ELEMENTARY_SCHOOLS = "ecoles_elementaires"
NURSERY_SCHOOLS = "ecoles_maternelles"
GREEN_SPACES = "espaces_verts"
WASTE_POINTS = "pavda_points"

# Every portal source, in landing order.
SOURCES = (
    SALES,
    HOUSING,
    MIDDLE_SCHOOLS,
    ELEMENTARY_SCHOOLS,
    NURSERY_SCHOOLS,
    GREEN_SPACES,
    WASTE_POINTS,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table exactly as stored: raw text, missing tokens included."""
    return spark.read.parquet(table_path(root, name))


def source_columns(df: DataFrame) -> list[str]:
    """The source fields of a table, in order (landing fields left out)."""
    return [c for c in df.columns if c not in LANDING_FIELDS]


def with_missing_as_null(df: DataFrame) -> DataFrame:
    """Read every text source field with the missing-value tokens as null."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *[
            null_if_missing(F.col(f"`{c}`")).alias(c)
            if c in text and c not in LANDING_FIELDS
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def read_text(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table as nullable text: missing-value tokens read as null."""
    return with_missing_as_null(read_landed(spark, root, name))
