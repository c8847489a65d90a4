"""Row filters.  Each keeps rows for which a condition is true; null fails."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.schema import q
from civiclake.sources.tables import source_columns


def any_not_null(columns: Iterable[str]) -> Column:
    """True when at least one of the columns holds a value."""
    return reduce(lambda a, b: a | b, [q(c).isNotNull() for c in columns], F.lit(False))


def all_null(columns: Iterable[str]) -> Column:
    return ~any_not_null(columns)


def drop_blank_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows whose source fields are all null (landing fields ignored)."""
    cols = list(columns) if columns is not None else source_columns(df)
    return df.where(any_not_null(cols))


def is_header_repeat(c: str) -> Column:
    """True when the cell holds its own column name; null is not a repeat."""
    return q(c).eqNullSafe(F.lit(c))


def drop_repeated_headers(df: DataFrame, c: str) -> DataFrame:
    """Drop rows in which the column holds its own name; nulls are kept."""
    return df.where(~is_header_repeat(c))


def filter_in_set(df: DataFrame, c: str, values: Iterable[str]) -> DataFrame:
    """Exact, case-sensitive membership; nulls fail."""
    return df.where(q(c).isin(*values))


def filter_between(df: DataFrame, c: str, lo, hi) -> DataFrame:
    """Inclusive range; nulls fail."""
    return df.where(q(c).between(lo, hi))


def within_bounds(bounds: Mapping[str, tuple]) -> Column:
    """All inclusive bounds hold; a null value fails."""
    conds = [F.coalesce(q(c).between(lo, hi), F.lit(False)) for c, (lo, hi) in bounds.items()]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def filter_outlier_bounds(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    return df.where(within_bounds(bounds))


def drop_null_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the named columns."""
    return df.where(reduce(lambda a, b: a & b, [q(c).isNotNull() for c in columns], F.lit(True)))
