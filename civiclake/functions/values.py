"""Typed values from export text: missing tokens, numbers and dates.

Every builder takes and returns a ``Column`` and only uses Spark's built-in
expressions, so the work stays inside whole-stage code generation.  Casts use
the ``try_`` forms so that bad text gives null under ANSI mode instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.patterns import INTEGER_TEXT, MISSING_TOKENS, NUMBER

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
# Largest magnitude below which every whole double converts to bigint exactly.
_LONG_SAFE = 9.2e18


def col(c: Column | str) -> Column:
    """Accept a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null when the text is exactly one of the missing-value tokens."""
    c = col(c)
    return F.when(~c.isin(*tokens), c)


def to_number(c: Column | str) -> Column:
    """Double from a plain decimal or exponent number, else null.

    Spark's own cast accepts forms such as ``12f``, ``1d``, ``NaN`` and
    ``Infinity``; the explicit pattern rejects them before the cast.
    """
    c = col(c)
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def to_locale_number(c: Column | str) -> Column:
    """Double from French-formatted text: commas become dots, ASCII spaces go.

    ``1 234,50`` gives 1234.5.  A thousands dot (``1.234,50``) or a
    non-breaking space leaves text that is no number, so null.
    """
    return to_number(F.translate(col(c), ", ", "."))


def to_whole(d: Column, dtype: str = "bigint") -> Column:
    """Narrow a double to an integer type only when it is a whole value in range."""
    whole = (d == F.floor(d))
    if dtype == "int":
        in_range = d.between(_INT_MIN, _INT_MAX)
    else:
        in_range = F.abs(d) < F.lit(_LONG_SAFE)
    return F.when(whole & in_range, d.cast(dtype))


def to_whole_number(c: Column | str, dtype: str = "bigint") -> Column:
    """Integer from number text, kept only when whole (``2015.0`` gives 2015)."""
    return to_whole(to_number(c), dtype)


def is_integer_text(c: Column | str) -> Column:
    """True for an optional sign and digits that fit in a signed 64-bit integer."""
    c = col(c)
    return c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def to_date_ymd(c: Column | str, fmt: str = "yyyy-M-d") -> Column:
    """Date from year-month-day text; impossible or other formats give null."""
    return F.try_to_date(col(c), fmt)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(d), "month")
