"""Postal codes, INSEE codes and district numbers.

The district of a row is read in several ways depending on the source, and the
rules deliberately differ: sales and housing drop postal code 75116, green
spaces read it as district 16 and drop-off points as 75.  Each rule is its own
builder so that the jobs never share one by accident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.patterns import (
    FIVE_DIGITS,
    INSEE_ANY,
    ONE_OR_TWO_DIGITS,
    POSTAL_EXACT,
    POSTAL_PARIS,
)
from civiclake.functions.values import col


def is_paris_postal(c: Column | str, pattern: str = POSTAL_PARIS) -> Column:
    """True when the code starts with 75001-75020; null codes are false."""
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def postal_suffix(c: Column | str) -> Column:
    """Last two characters of a postal code, as text (``75005`` gives ``05``)."""
    return F.right(col(c), F.lit(2))


def postal_suffix_int(c: Column | str) -> Column:
    """Last two characters of a postal code as an integer, null unless two digits."""
    s = postal_suffix(c)
    return F.when(s.rlike(r"^[0-9]{2}$"), s.cast("int"))


def first_five_digits(c: Column | str) -> Column:
    """First run of five consecutive digits anywhere in the text, else null."""
    return F.regexp_substr(col(c), F.lit(FIVE_DIGITS))


def district_from_prefixed_postal(c: Column | str) -> Column:
    """Last two digits of a five-digit code that starts with 75, else null."""
    c = col(c)
    return F.when(c.startswith("75"), postal_suffix_int(c))


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def district_from_insee_or_label(insee: Column | str, label: Column | str) -> Column:
    """Per row: the two digits after the first ``751`` in the INSEE code, else the
    first one- or two-digit run of the label.  No range check: ``75199`` gives 99."""
    code = _nonempty(F.regexp_extract(col(insee), INSEE_ANY, 1))
    text = F.regexp_substr(col(label), F.lit(ONE_OR_TWO_DIGITS))
    return F.coalesce(code, text).try_cast("int")


def district_from_text(c: Column | str) -> Column:
    """``dd`` of a padded ``750dd`` code, else the first one- or two-digit run."""
    c = col(c)
    exact = _nonempty(F.regexp_extract(c, POSTAL_EXACT, 1))
    loose = F.regexp_substr(c, F.lit(ONE_OR_TWO_DIGITS))
    return F.coalesce(exact, loose).try_cast("int")


def district_label(c: Column | str) -> Column:
    """Two-digit zero-padded label for districts 1-20, else null."""
    c = col(c)
    return F.when(c.between(1, 20), F.format_string("%02d", c))
