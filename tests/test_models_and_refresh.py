"""Models on held-out data, and the laws of the refresh, merge and streaming runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from civiclake.plans import refresh
from civiclake.plans.sales import enrich_sales
from civiclake.sources import store
from civiclake.sources.tables import HOUSING, SALES, read_landed, read_text, table_path, with_missing_as_null
from civiclake.streaming import sales as sales_stream


def test_incremental_load_is_idempotent_and_split_independent(spark, tiny_dir):
    raw = read_landed(spark, tiny_dir, SALES)
    expected = sorted(map(tuple, enrich_sales(with_missing_as_null(raw.dropDuplicates(["line_no"])),
                                              keep=("line_no",)).collect()), key=str)
    per_year = raw.groupBy(F.year("landed_at").alias("y")).agg(F.max("landed_at").alias("upto"))
    bounds = [r.upto for r in per_year.orderBy("y").collect()]
    for cuts in (bounds, bounds[::3] + [bounds[-1]], [bounds[-1]]):
        root = tempfile.mkdtemp(prefix="civiclake-test-load-")
        for upto in cuts:
            refresh.load_sales_increment(spark, raw.where(F.col("landed_at") <= F.lit(upto)), root)
        # a rerun after a stop loads nothing twice
        refresh.load_sales_increment(spark, raw, root)
        got = sorted(map(tuple, refresh.read_loaded_sales(spark, root).collect()), key=str)
        assert got == expected


def test_merge_order_does_not_matter(spark, tiny_dir):
    raw = read_landed(spark, tiny_dir, HOUSING)
    batches = refresh.landing_batches(raw)
    results = []
    for order in (batches, batches[::-1], batches + batches[:1]):
        root = tempfile.mkdtemp(prefix="civiclake-test-merge-")
        state = None
        for start in order:
            state = refresh.merge_latest(spark, root, raw.where(refresh.in_batch("year", start)), "id_programme")
        results.append(sorted(map(tuple, refresh.latest_programmes(state).collect()), key=str))
    assert results[0] == results[1] == results[2]


def test_stream_restart_loads_each_line_once(spark, tiny_dir):
    base = tempfile.mkdtemp(prefix="civiclake-test-stream-")
    schema = read_landed(spark, tiny_dir, SALES).schema
    for _ in range(2):
        stream = sales_stream.landed_stream(spark, sales_stream.any_layout(table_path(tiny_dir, SALES)), schema)
        sales_stream.stream_to_silver(stream, f"{base}/silver", f"{base}/ckpt").awaitTermination()
    out = refresh.read_loaded_sales(spark, f"{base}/silver")
    assert out.count() == out.select("line_no").distinct().count()
    raw = read_landed(spark, tiny_dir, SALES).dropDuplicates(["line_no"])
    assert out.count() == enrich_sales(with_missing_as_null(raw)).count()


def test_audit_rows_counts_each_table(spark, tiny_dir):
    tables = {name: read_landed(spark, tiny_dir, name) for name in (SALES, HOUSING)}
    got = {r.table_name: r.rows for r in refresh.audit_rows(tables).collect()}
    assert got == {name: df.count() for name, df in tables.items()}


def test_deliveries_in_any_order_give_every_line(spark, tiny_dir):
    raw = read_landed(spark, tiny_dir, SALES)
    root = tempfile.mkdtemp(prefix="civiclake-test-increment-")
    for part in (3, 0, 2, 1, 0):
        refresh.load_sales_increment(spark, raw.where(F.pmod("line_no", F.lit(4)) == part), root)
    expected = enrich_sales(with_missing_as_null(raw.dropDuplicates(["line_no"])))
    assert refresh.read_loaded_sales(spark, root).count() == expected.count()


def test_large_deliveries_are_compared_in_more_tasks(spark, tiny_dir, monkeypatch):
    raw = read_landed(spark, tiny_dir, SALES).limit(400)
    monkeypatch.setattr(refresh, "LINES_A_TASK", 20)
    root = tempfile.mkdtemp(prefix="civiclake-test-tasks-")
    refresh.load_sales_increment(spark, raw.unionByName(raw), root)
    written = spark.read.parquet(f"{root}/_lines/batch=0")
    assert written.count() == written.select("line_no").distinct().count() == 400
    assert written.select(F.input_file_name()).distinct().count() > 30
    assert set(written.columns) == set(raw.columns)


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, tiny_dir):
    raw = read_landed(spark, tiny_dir, HOUSING).where("id_programme is not null")
    root = tempfile.mkdtemp(prefix="civiclake-test-merge-")
    state = refresh.merge_latest(spark, root, raw, "id_programme")

    def files() -> dict[str, int]:
        found = [os.path.join(d, n) for d, _, names in os.walk(f"{root}/rows") for n in names if n.endswith(".parquet")]
        return {path: os.stat(path).st_mtime_ns for path in found}

    before = files()
    refresh.merge_latest(spark, root, raw, "id_programme")
    assert files() == before
    n = state.count()
    one = spark.createDataFrame(state.limit(1).collect(), state.schema)
    one = one.withColumn("landed_at", F.lit("2031-01-01").cast("timestamp")).withColumn("adresse", F.lit("new"))
    merged = refresh.merge_latest(spark, root, one, "id_programme")
    after = files()
    kept = before.keys() & after.keys()
    assert {os.path.dirname(p) for p in before.keys() ^ after.keys()} == {os.path.dirname(p) for p in after.keys() - kept}
    assert len({os.path.dirname(p) for p in after.keys() - kept}) == 1
    assert all(before[p] == after[p] for p in kept)
    assert merged.count() == n and merged.where("adresse = 'new'").count() == 1


def test_a_stopped_merge_is_finished_by_the_next_read(spark):
    root = tempfile.mkdtemp(prefix="civiclake-test-merge-")
    rows = spark.createDataFrame([(i, "old") for i in range(50)], "id long, v string").withColumn("bucket", store.bucket_of("id"))
    store.replace_buckets(rows, root)
    store.write_next(rows.where("bucket < 3").withColumn("v", F.lit("new")), f"{root}/changes")  # stopped here
    found = store.read_buckets(spark, root, rows.drop("bucket").schema)
    assert {(r.bucket < 3, r.v) for r in found.collect()} == {(True, "new"), (False, "old")}
    assert found.count() == 50


def test_history_takes_late_batches(spark):
    # Made-up deliveries of one point; the last to arrive lies within an interval.
    rows = [(i, "P", state, dt.datetime(2024, month, 1)) for i, (state, month) in enumerate(zip("AABA", (1, 5, 6, 3)))]
    late = (9, "P", "B", dt.datetime(2024, 2, 1))
    schema = "line_no long, pavda_idt string, pavda_etat string, landed_at timestamp"
    root = tempfile.mkdtemp(prefix="civiclake-test-history-")
    for batch in (rows[:2], rows[2:], [late], [late], rows[:1]):
        history = refresh.extend_history(spark, root, spark.createDataFrame(batch, schema))
    found = [(r.pavda_etat, r.valid_from.month, r.line_no, r.is_current) for r in history.orderBy("valid_from").collect()]
    assert found == [("A", 1, 0, False), ("B", 2, 9, False), ("A", 3, 3, False), ("B", 6, 2, True)]
