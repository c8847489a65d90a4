"""Typed tables keep every cell of the exports."""

from __future__ import annotations

import tempfile

import pytest

from civiclake.plans.typed_tables import bronze_typed_tables, content_rows, write_typed_table, write_typed_tables
from civiclake.sources.tables import SOURCES, read_text, source_columns


def test_types_hold_for_whole_columns(spark):
    rows = [
        ("000001", " 1.5 ", "12", "NA?", None, 1),
        ("-7", "2e3", "9223372036854775808", "7", None, 2),
        (None, ".5", "+3", None, None, 3),
        ("code", "number", "large", "text", "nothing", 4),  # a repeated header
        (None, None, None, None, None, 5),
    ]
    text = spark.createDataFrame(rows, "code string, number string, large string, text string, nothing string, line_no long")
    path = tempfile.mkdtemp(prefix="civiclake-test-typed-")
    found = {r.column_name: tuple(r)[2:] for r in write_typed_tables({"t": text}, path).collect()}
    assert found == {
        "code": ("bigint", 3, 2, -7.0, 1.0),
        "number": ("double", 3, 3, 0.5, 2000.0),
        "large": ("double", 3, 3, 3.0, float(2**63)),
        "text": ("string", 3, 2, None, None),
        "nothing": ("string", 3, 0, None, None),
    }
    assert sorted(r.number for r in spark.read.parquet(f"{path}/t").collect()) == [0.5, 1.5, 2000.0]
    again = write_typed_table(content_rows(text.limit(0)), f"{path}/t")
    assert [tuple(r)[1:4] for r in again.collect()] == [("string", 0, 0)] * 5
    assert spark.read.parquet(f"{path}/t").count() == 0


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_no_cell_is_lost(spark, folder):
    from tests.conftest import data_dir

    root = data_dir("sf0.001" if folder == "tiny" else "odd")
    found = {(r.table_name, r.column_name): r for r in bronze_typed_tables(spark, root).collect()}
    for name in SOURCES:
        text = content_rows(read_text(spark, root, name))
        n = text.count()
        filled = text.selectExpr(*[f"count(`{c}`) as `{c}`" for c in text.columns]).first()
        assert source_columns(text) == [c for t, c in found if t == name]
        assert all((found[name, c].rows, found[name, c].non_null) == (n, filled[c]) for c in text.columns)
