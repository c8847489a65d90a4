"""CSV reading, writing and bronze landing on files written by the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from civiclake.plans.refresh import (
    csv_reader,
    landed_reader,
    refresh_drop_off_points,
    refresh_sales_housing,
    refresh_silver,
)
from civiclake.plans.sales import read_sales_export
from civiclake.sources.bronze import land_exports
from civiclake.sources.csv import choose_delimiter, has_column, read_csv_text, write_csv
from civiclake.sources.tables import SOURCES, read_landed


def write_file(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="civiclake-test-")


def test_round_trip_keeps_awkward_text(spark, folder):
    src = write_file(
        folder,
        "export.csv",
        "\ufeffid;nom;adresse\n"
        '1;"Élan; quoted";"line one\nline two"\n'
        '2;"say ""hi""";  padded  \n'
        "3;NA;\n",
    )
    df = read_csv_text(spark, src, sep=";", multi_line=True)
    assert df.columns == ["id", "nom", "adresse"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        ("1", "Élan; quoted", "line one\nline two"),
        ("2", 'say "hi"', "  padded  "),
        ("3", None, None),
    ]
    out = os.path.join(folder, "out")
    write_csv(df, out)
    back = sorted(tuple(r) for r in read_csv_text(spark, out, sep=",", multi_line=True).collect())
    assert back == rows


def test_delimiter_probe_gives_equal_results(spark, folder):
    semi = write_file(folder, "semi.csv", "valeur_fonciere;code_postal\n1 000,5;75005\n")
    comma = write_file(folder, "comma.csv", 'valeur_fonciere,code_postal\n"1 000,5",75005\n')
    assert choose_delimiter(spark, semi, has_column("valeur_fonciere")) == ";"
    assert choose_delimiter(spark, comma, has_column("valeur_fonciere")) == ","
    a = [tuple(r) for r in read_sales_export(spark, semi).collect()]
    b = [tuple(r) for r in read_sales_export(spark, comma).collect()]
    assert a == b == [("1 000,5", "75005")]


@pytest.mark.parametrize(
    ("last", "in_parts"),
    [('7;"a ""b"";c"\n', True), ('7;"one\ntwo"\n', False), ("7;one\rtwo\n", False), ("7;x\n \n", False)],
)
def test_large_exports_are_landed_in_parts_unless_records_span_lines(spark, folder, last, in_parts):
    src = write_file(folder, "export.csv", "id;nom\n" + "".join(f"{i};name {i}\n" for i in range(5000)) + last)
    expected = sorted(map(tuple, read_csv_text(spark, src, sep=";", multi_line=True).collect()), key=str)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        report = land_exports(spark, {"export": src}, os.path.join(folder, "bronze")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    landed = os.path.join(folder, "bronze", "export")
    assert [r.rows for r in report] == [len(expected)]
    assert sorted(map(tuple, read_csv_text(spark, landed, multi_line=True).collect()), key=str) == expected
    assert (sum(name.endswith(".csv") for name in os.listdir(landed)) > 1) == in_parts


def test_unreadable_export_raises(spark, folder):
    with pytest.raises(Exception):
        land_exports(spark, {"missing": os.path.join(folder, "nope.csv")}, os.path.join(folder, "bronze"))


def test_files_with_reordered_headers_fail(spark, folder):
    os.makedirs(os.path.join(folder, "two"))
    write_file(os.path.join(folder, "two"), "a.csv", "x;y\n1;2\n")
    write_file(os.path.join(folder, "two"), "b.csv", "y;x\n3;4\n")
    with pytest.raises(Exception):
        read_csv_text(spark, os.path.join(folder, "two"), sep=";").collect()


def test_refresh_of_all_tables_from_raw_exports_equals_the_landed_tables(spark, tiny_dir, folder):
    exports = {}
    for i, name in enumerate(SOURCES):
        raw = read_landed(spark, tiny_dir, name)
        exports[name] = os.path.join(folder, "exports", name)
        write_csv(raw.coalesce(1), exports[name], sep=";,"[i % 2])
    bronze = os.path.join(folder, "bronze")
    land_exports(spark, exports, bronze)
    for refresh in (refresh_silver, refresh_sales_housing, refresh_drop_off_points):
        results = []
        for kind, read in (("csv", csv_reader(spark, bronze)), ("landed", landed_reader(spark, tiny_dir))):
            silver = os.path.join(folder, kind)
            report = {r.job: r.rows for r in refresh(spark, read, silver).collect()}
            tables = {job: spark.read.parquet(f"{silver}/{job}") for job in report}
            results.append({job: sorted(str(r[:-1] if "landed_at" in t.columns else r) for r in t.collect()) for job, t in tables.items()})
            assert all(len(rows) == report[job] > 0 for job, rows in results[-1].items())
        assert results[0].keys() == results[1].keys()
        assert all(results[0][job] == results[1][job] for job in results[0])
