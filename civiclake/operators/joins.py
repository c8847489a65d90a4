"""Joins on keys that may be null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Join on the named columns, treating null keys as equal; keeps the left key columns.

    Spark plans a null-safe equality as an ordinary hash or sort-merge join
    key, so this is an equi-join like any other.
    """
    cols = list(cols)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    joined = left.join(renamed, cond, how)
    if how == "full":
        joined = joined.select(
            *[F.coalesce(left[c], F.col(f"_r_{c}")).alias(c) for c in cols],
            *[F.col(c) for c in left.columns if c not in cols],
            *[F.col(c) for c in renamed.columns if not c.startswith("_r_") or c[3:] not in cols],
        )
        return joined
    return joined.drop(*[f"_r_{c}" for c in cols])
