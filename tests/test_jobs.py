"""Table-level cases of the dataset jobs, on small tables built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from civiclake.plans.housing import aggregate_by_district_year, clean_programmes, clean_programmes_wide
from civiclake.plans.sales import clean_sales, enrich_sales, quarantine_sales
from civiclake.sources.tables import with_missing_as_null

LANDED = dt.datetime(2024, 1, 1, 12, 0, 0)


def table(spark, columns, rows):
    """A landed table: line numbers in row order, one landing time, text fields."""
    data = [(i + 1, *r, LANDED) for i, r in enumerate(rows)]
    schema = ", ".join(["line_no bigint", *[f"`{c}` string" for c in columns], "landed_at timestamp"])
    return with_missing_as_null(spark.createDataFrame(data, schema))


SALES_COLS = ["id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "code_postal",
              "type_local", "surface_reelle_bati", "nombre_pieces_principales", "longitude", "latitude"]


def sale(price, surface, postal="75005", nature="Vente", kind="Appartement", rooms="2", date="2021-03-04"):
    return ("M-1", date, nature, price, postal, kind, surface, rooms, "2.35", "48.85")


def test_outlier_bounds_are_inclusive(spark):
    rows = [sale("4000", "8"), sale("30000000", "1000"), sale("3999", "8"), sale("70000", "7"), sale("300001", "10")]
    out = enrich_sales(table(spark, SALES_COLS, rows)).select("valeur_fonciere", "surface_reelle_bati").collect()
    assert sorted(tuple(r) for r in out) == [(4000.0, 8.0), (30000000.0, 1000.0)]


def test_quarantine_and_enriched_cover_every_row(spark):
    rows = [
        sale("4000", "8"),
        (None,) * 10,
        ("id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "code_postal", "type_local",
         "surface_reelle_bati", "nombre_pieces_principales", "longitude", "latitude"),
        sale("4000", "8", postal="75116"),
        sale("4000", "8", nature="vente"),
        sale("4000", "8", kind="Dépendance"),
        sale("100", "8"),
        sale("4000000", "2000"),
        sale("4000", "0"),
    ]
    df = table(spark, SALES_COLS, rows)
    reasons = [r.reason for r in quarantine_sales(df).orderBy("line_no").collect()]
    assert reasons == ["blank", "header", "postal", "nature", "type", "unit_price", "surface", "unit_price"]
    assert enrich_sales(df).count() + len(reasons) == len(rows)


def test_sales_clean_skips_filters_of_absent_columns(spark):
    cols = [c for c in SALES_COLS if c != "type_local"]
    rows = [tuple(v for c, v in zip(SALES_COLS, sale("1 000,5", "10", kind=k)) if c != "type_local")
            for k in ("Maison", "Dépendance")]
    out = clean_sales(table(spark, cols, rows))
    assert out.count() == 2
    assert "type_local" not in out.columns
    assert out.first()["valeur_fonciere"] == 1000.5
    assert out.first()["arrondissement"] == "05"


def test_sales_clean_needs_a_known_column(spark):
    with pytest.raises(ValueError):
        clean_sales(table(spark, ["other"], [("x",)]))


def test_enriched_sales_names_missing_columns(spark):
    with pytest.raises(ValueError, match="surface_reelle_bati"):
        enrich_sales(table(spark, [c for c in SALES_COLS if c != "surface_reelle_bati"], [("x",) * 9]))


HOUSING_COLS = ["id_programme", "annee", "arrondissement", "code_postal", "nb_total", "nb_plai", "nb_plus",
                "nb_plus_cd", "nb_pls"]


def test_housing_aggregate_sums_and_sorts(spark):
    rows = [
        ("P1", "2015", "9", "75005", "10", "1", "1", "1", "1"),
        ("P2", "2015.0", "5", "75005", "5", None, None, None, None),
        ("P3", "2014", "6", "75006", None, None, None, None, None),
        ("P4", None, "5", "75005", "7", None, None, None, None),
        ("P5", "2014", "6", "75116", "100", None, None, None, None),
    ]
    wide = clean_programmes_wide(table(spark, HOUSING_COLS, rows))
    got = [tuple(r) for r in aggregate_by_district_year(wide).collect()]
    assert got == [(6, 2014, 0, 0, 0, 0, 0), (5, 2015, 15, 1, 1, 1, 1)]


def test_postal_code_replaces_source_district(spark):
    rows = [("P1", "2015", "9", "75005", "1", "1", "1", "1", "1")]
    out = clean_programmes(table(spark, HOUSING_COLS, rows)).first()
    assert out["arrondissement"] == 5


def test_housing_display_labels_are_renamed(spark):
    cols = ["Identifiant livraison", "Année du financement - agrément", "Code postal",
            "Nombre total de logements financés"]
    out = clean_programmes(table(spark, cols, [("P1", "2015", "75005", "12.0")]))
    assert out.columns == ["id_programme", "annee", "arrondissement", "code_postal", "nb_total"]
    assert tuple(out.first()) == ("P1", 2015, 5, "75005", 12)


SCHOOL_COLS = ["annee_scol", "libelle", "arr_libelle", "arr_insee"]


GREEN_COLS = ["nsq_espace_vert", "nom_ev", "type_ev", "adresse_codepostal"]


WASTE_COLS = ["pavda_idt", "arrdt", "code_insee", "geo_point_2d", "geo_shape"]


def test_schema_and_filter_operators(spark):
    from civiclake.operators.filters import (
        drop_blank_rows,
        drop_null_keys,
        drop_repeated_headers,
        filter_between,
        filter_in_set,
        filter_outlier_bounds,
    )
    from civiclake.operators.schema import ensure_columns, rename_present, select_present, select_required

    df = table(spark, ["a", "b"], [("x", "1"), (None, None), ("a", "b"), ("y", None)])
    assert drop_blank_rows(df).count() == 3
    assert drop_repeated_headers(df, "a").count() == 3
    assert drop_null_keys(df, ["b"]).count() == 2
    assert filter_in_set(df, "a", ["x", "y"]).count() == 2
    nums = spark.createDataFrame([(5, 1.0), (21, 2.0), (None, 3.0), (1, 9.5)], "d int, s double")
    assert filter_between(nums, "d", 1, 20).count() == 2
    assert filter_outlier_bounds(nums, {"d": (1, 20), "s": (0.0, 5.0)}).count() == 1
    assert select_present(df, ["b", "zz", "a"]).columns == ["b", "a"]
    with pytest.raises(ValueError, match="zz"):
        select_required(df, ["a", "zz"])
    assert rename_present(df, {"a": "alpha", "q": "w"}).columns[1] == "alpha"
    with pytest.raises(ValueError):
        rename_present(df, {"a": "b"})
    added = ensure_columns(df, {"c": "int", "a": "string"})
    assert added.columns[-1] == "c" and dict(added.dtypes)["c"] == "int"
