"""Parcel histories, whole-sale prices, revisions, school changes and access to places."""

from __future__ import annotations

import datetime as dt

from civiclake.plans.market import mutation_summaries, revised_prices, whole_sales
from civiclake.plans.parcels import parcel_history
from civiclake.plans.refresh import extend_history, refresh_drop_off_points

LANDED = dt.datetime(2024, 1, 1, 12)
AT = "longitude double, latitude double"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def register(spark, lines):
    """Lines of (sale, date, price, kind, surface, parcel, postal code)."""
    names = "id_mutation date_mutation valeur_fonciere type_local surface_reelle_bati id_parcelle code_postal"
    schema = "line_no bigint, " + ", ".join(f"{c} string" for c in names.split())
    schema += ", nature_mutation string, landed_at timestamp"
    return spark.createDataFrame([(i, *x, "Vente", LANDED) for i, x in enumerate(lines)], schema)


def test_parcel_history_orders_sales_and_counts_days(spark):
    lines = register(spark, [
        ("B", "2020-01-11", "200", None, None, "P1", None),
        ("A", "2020-01-01", "100", None, None, "P1", None),
        ("A", "2020-01-01", "100", None, None, "P2", None),
        ("A", "2020-01-01", "100", None, None, "P1", None),
        ("C", "2020-01-11", None, None, None, "P1", None),
        ("D", "inconnue", "5", None, None, "P1", None),
        ("E", "2020-02-01", "7", None, None, None, None),
    ])
    first, second = dt.date(2020, 1, 1), dt.date(2020, 1, 11)
    assert rows(parcel_history(lines, mutation_summaries(lines))) == [
        ("P1", 1, "A", first, 100.0, None),
        ("P1", 2, "B", second, 200.0, 10),
        ("P1", 3, "C", second, None, 0),
        ("P1", 4, "D", None, 5.0, None),
        ("P2", 1, "A", first, 100.0, None),
    ]


def test_whole_sales_divide_the_price_by_all_dwellings(spark):
    flat, house, shed, shop = "Appartement", "Maison", "Dépendance", "Local industriel. commercial ou assimilé"
    lines = register(spark, [
        ("kept", "2020-05-02", "600000", flat, "40", None, "75005"),
        ("kept", "2020-05-01", "600000", house, "20", None, "75006"),
        ("kept", None, None, shed, None, None, "75005"),
        ("with a shop", "2020-05-02", "600000", flat, "40", None, "75005"),
        ("with a shop", "2020-05-02", "600000", shop, "40", None, "75005"),
        ("two prices", "2020-05-02", "600000", flat, "40", None, "75005"),
        ("two prices", "2020-05-02", "600001", flat, "40", None, "75005"),
        ("no surface", "2020-05-02", "600000", flat, "40", None, "75005"),
        ("no surface", "2020-05-02", "600000", flat, None, None, "75005"),
        ("surface zero", "2020-05-02", "600000", flat, "0", None, "75005"),
        ("only a shed", "2020-05-02", "600000", shed, "40", None, "75005"),
        ("elsewhere", "2020-05-02", "600000", flat, "40", None, "92100"),
        ("too cheap", "2020-05-02", "6000", flat, "40", None, "75005"),
    ])
    assert rows(whole_sales(lines)) == [("kept", dt.date(2020, 5, 1), None, 2, 60.0, 600000.0, 10000.0)]


def test_revisions_describe_all_lines_landed_by_then(spark):
    early, late = dt.datetime(2021, 3, 1), dt.datetime(2022, 8, 1)
    data = [(2020, early, 10.0), (2020, early, 20.0), (2020, late, 30.0), (2020, late, 40.0), (2021, late, 5.0), (None, late, 1.0)]
    out = revised_prices(spark.createDataFrame(data, "annee int, landed_at timestamp, prix_m2 double"))
    assert rows(out) == [
        (2020, dt.date(2021, 1, 1), 2, 15.0, 0.5, None),
        (2020, dt.date(2022, 7, 1), 4, 25.0, 1.0, 25.0 / 15.0 - 1),
        (2021, dt.date(2022, 7, 1), 1, 5.0, 1.0, None),
    ]


def test_adding_an_export_twice_leaves_the_history_unchanged(spark, tmp_path):
    def export(month, state, line):
        data = [("PAV1", state, dt.datetime(2024, month, 1), line), ("PAV2", "En service", dt.datetime(2024, month, 1), line + 1)]
        return spark.createDataFrame(data, "pavda_idt string, pavda_etat string, landed_at timestamp, line_no bigint")

    exports = [export(1, "En service", 1), export(2, "Hors service", 3), export(3, "Hors service", 5)]
    for batch in exports:
        once = rows(extend_history(spark, str(tmp_path), batch))
    for batch in exports:
        assert rows(extend_history(spark, str(tmp_path), batch)) == once
    assert len(once) == 3


def test_drop_off_points_are_written(spark, tiny_dir, tmp_path):
    from civiclake.plans.refresh import landed_reader

    report = refresh_drop_off_points(spark, landed_reader(spark, tiny_dir), str(tmp_path)).first()
    assert report.rows == spark.read.parquet(f"{tmp_path}/food_waste_points").count() > 0
