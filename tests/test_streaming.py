"""Streaming jobs over a landing folder that receives files one after another."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from civiclake.plans.refresh import read_loaded_sales
from civiclake.streaming.sales import landed_stream, read_monthly_counts, stream_monthly_counts, stream_to_silver

SCHEMA = (
    "line_no bigint, id_mutation string, date_mutation string, nature_mutation string, "
    "valeur_fonciere string, code_postal string, type_local string, surface_reelle_bati string, "
    "nombre_pieces_principales string, longitude string, latitude string, landed_at timestamp"
)


def line(no, landed, date="2021-01-15"):
    # a made-up sales line for the test
    return (no, f"M-{no}", date, "Vente", "450000", "75005", "Appartement", "45", "2", "2.35", "48.85", landed)


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_lines_are_counted_apart_and_copies_once(spark):
    base = tempfile.mkdtemp(prefix="civiclake-test-stream-")
    landing = os.path.join(base, "landing")
    land(spark, landing, [line(1, dt.datetime(2021, 6, 1)), line(2, dt.datetime(2021, 7, 1))])
    # second delivery: a late line for the same month and a copy of line 1
    land(spark, landing, [line(3, dt.datetime(2022, 3, 1)), line(1, dt.datetime(2021, 6, 1))])
    schema = spark.read.parquet(landing).schema
    stream = landed_stream(spark, landing, schema, files_per_trigger=1)
    stream_monthly_counts(stream, os.path.join(base, "counts"), os.path.join(base, "ckpt")).awaitTermination()
    rows = [tuple(r) for r in read_monthly_counts(spark, os.path.join(base, "counts")).collect()]
    assert rows == [(dt.date(2021, 1, 1), 5, 2, 1)]

    stream = landed_stream(spark, landing, schema, files_per_trigger=1)
    stream_to_silver(stream, os.path.join(base, "silver"), os.path.join(base, "ckpt2")).awaitTermination()
    silver = read_loaded_sales(spark, os.path.join(base, "silver"))
    assert sorted(r.line_no for r in silver.collect()) == [1, 2, 3]


def test_lines_delivered_long_after_others_are_kept(spark):
    base = tempfile.mkdtemp(prefix="civiclake-test-stream-")
    landing = os.path.join(base, "landing")
    land(spark, landing, [line(1, dt.datetime(2022, 6, 1))])
    for _ in range(2):
        stream = landed_stream(spark, landing, spark.read.parquet(landing).schema, files_per_trigger=1)
        stream_to_silver(stream, os.path.join(base, "silver"), os.path.join(base, "ckpt")).awaitTermination()
        land(spark, landing, [line(2, dt.datetime(2021, 6, 1)), line(1, dt.datetime(2022, 6, 1))])
    assert sorted(r.line_no for r in read_loaded_sales(spark, os.path.join(base, "silver")).collect()) == [1, 2]


def test_a_restarted_stream_keeps_no_lines_as_state(spark):
    base = tempfile.mkdtemp(prefix="civiclake-test-stream-")
    landing, checkpoint = os.path.join(base, "landing"), os.path.join(base, "ckpt")
    for start in (1, 101, 51):  # the last delivery repeats half of each earlier one
        land(spark, landing, [line(no, dt.datetime(2021, 6, 1)) for no in range(start, start + 100)])
        stream = landed_stream(spark, landing, spark.read.parquet(landing).schema)
        stream_monthly_counts(stream, os.path.join(base, "silver"), checkpoint).awaitTermination()
        assert not os.path.exists(os.path.join(checkpoint, "state"))
    assert [tuple(r)[2:] for r in read_monthly_counts(spark, os.path.join(base, "silver")).collect()] == [(200, 0)]
