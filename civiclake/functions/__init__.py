"""Column expressions used by the cleaning jobs and queries."""

from civiclake.functions.codes import (
    district_from_insee_or_label,
    district_from_prefixed_postal,
    district_from_text,
    district_label,
    first_five_digits,
    is_paris_postal,
    postal_suffix,
    postal_suffix_int,
)
from civiclake.functions.values import (
    is_integer_text,
    month_start,
    null_if_missing,
    to_date_ymd,
    to_locale_number,
    to_number,
    to_whole,
    to_whole_number,
    utc_date,
)

__all__ = [
    "district_from_insee_or_label",
    "district_from_prefixed_postal",
    "district_from_text",
    "first_five_digits",
    "is_integer_text",
    "is_paris_postal",
    "month_start",
    "null_if_missing",
    "postal_suffix",
    "postal_suffix_int",
    "to_date_ymd",
    "to_locale_number",
    "to_number",
    "to_whole",
    "to_whole_number",
    "utc_date",
]
