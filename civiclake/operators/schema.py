"""Schema conformance: projecting, renaming and completing columns.

Column presence is checked while the plan is built, so a missing column fails
before any data is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def q(name: str):
    """A column reference that is safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def select_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order."""
    present = [c for c in columns if c in df.columns]
    return df.select(*[q(c) for c in present])


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "table") -> None:
    """Fail naming the missing columns and the columns that were found."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(
            f"{what}: missing required columns {missing}; found {list(df.columns)}"
        )


def select_required(df: DataFrame, columns: Iterable[str], what: str = "table") -> DataFrame:
    """Project the listed columns in order, failing if one is absent."""
    columns = list(columns)
    require_columns(df, columns, what)
    return df.select(*[q(c) for c in columns])


def rename_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source labels to canonical names; absent labels are ignored.

    Matching is exact (case-sensitive).  Two columns ending under one name is
    an error rather than a silent duplicate.
    """
    names = [mapping.get(c, c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {old!r} would both be named {new!r}"
            )
        seen[new] = old
    return df.toDF(*names)


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def ensure_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add each absent column as a typed null."""
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
