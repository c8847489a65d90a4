"""Value-level cases of the column expressions, on rows built by the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civiclake.functions import (
    district_from_insee_or_label,
    district_from_prefixed_postal,
    district_from_text,
    district_label,
    first_five_digits,
    is_paris_postal,
    null_if_missing,
    postal_suffix_int,
    to_date_ymd,
    to_locale_number,
    to_number,
    to_whole_number,
)
from civiclake.plans.sales import room_class, unit_price


def one(spark, expr, *values, schema="a string"):
    rows = [(v,) if not isinstance(v, tuple) else v for v in values]
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("r")).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [("75001", True), ("75020", True), ("75000", False), ("75021", False), ("75116", False),
     ("175001", False), ("750011", True), (None, False), (" 75011", False), ("75005.0", True)],
)
def test_paris_postal(spark, text, expected):
    assert one(spark, is_paris_postal("a"), text) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [("1 234,50", 1234.5), ("1.234,50", None), ("1e3", 1000.0), ("12f", None), ("194900,00", 194900.0),
     ("1 250 000,50", None), (None, None), ("NaN", None), ("-3,5", -3.5)],
)
def test_locale_number(spark, text, expected):
    assert one(spark, to_locale_number("a"), text) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [("2015.0", 2015.0), ("1,5", None), ("inf", None), (" 12 ", 12.0), (".5", 0.5), ("1.", 1.0),
     ("Infinity", None), ("1d", None), ("n.c.", None)],
)
def test_number(spark, text, expected):
    assert one(spark, to_number("a"), text) == [expected]


@pytest.mark.parametrize(
    "text, expected", [("2015.0", 2015), ("12.0", 12), ("1,5", None), ("1.5", None), ("inf", None), ("", None)]
)
def test_whole_number(spark, text, expected):
    assert one(spark, to_whole_number("a", "bigint"), text) == [expected]


def test_dates(spark):
    import datetime as dt

    got = one(spark, to_date_ymd("a"), "2021-03-04", "2021-02-30", "04/03/2021", "inconnue", None)
    assert got == [dt.date(2021, 3, 4), None, None, None, None]


def test_missing_tokens(spark):
    got = one(spark, null_if_missing("a"), "NA", " NA", "", "n/a", "#N/A N/A", "x", None)
    assert got == [None, " NA", None, None, None, "x", None]


@pytest.mark.parametrize(
    "text, expected", [("75005", 5), ("75001.0", None), ("750011", 11), ("75020", 20)]
)
def test_postal_suffix(spark, text, expected):
    assert one(spark, postal_suffix_int("a"), text) == [expected]


@pytest.mark.parametrize(
    "text, code, district",
    [("F-75012 Paris", "75012", 12), ("75012.0", "75012", 12), ("7501", None, None),
     ("94300", "94300", None), ("75116", "75116", 16), ("750 12", None, None)],
)
def test_green_postal(spark, text, code, district):
    assert one(spark, first_five_digits("a"), text) == [code]
    assert one(spark, district_from_prefixed_postal(first_five_digits("a")), text) == [district]


@pytest.mark.parametrize(
    "insee, label, expected",
    [("75105", "9e", 5), (None, "12ème Ardt", 12), ("92012", "Zone 3", 3), ("75199", "5e", 99),
     (None, "75005", 75), ("75105.0", None, 5), (None, None, None)],
)
def test_school_district(spark, insee, label, expected):
    got = one(spark, district_from_insee_or_label("a", "b"), (insee, label), schema="a string, b string")
    assert got == [expected]


@pytest.mark.parametrize(
    "text, expected", [(" 75005 ", 5), ("5ème", 5), ("75116", 75), ("centre", None), ("05", 5)]
)
def test_district_text(spark, text, expected):
    assert one(spark, district_from_text("a"), text) == [expected]


def test_district_label(spark):
    assert one(spark, district_label("a"), 5, 20, 0, 75, None, schema="a int") == ["05", "20", None, None, None]


def test_room_classes(spark):
    got = one(spark, room_class(F.col("a")), -1.0, 0.0, 1.0, 1.5, 4.0, 5.0, 100.0, 101.0, None, schema="a double")
    assert got == [None, "T1", "T1", "T2", "T4", "T5+", "T5+", None, None]


def test_unit_price(spark):
    got = one(spark, unit_price(F.col("a"), F.col("b")), (450000.0, 45.0), (450000.0, 0.0), (None, 3.0),
              schema="a double, b double")
    assert got == [10000.0, None, None]
