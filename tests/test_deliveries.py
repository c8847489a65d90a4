"""Distinct counts from stored summaries against exact counts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from civiclake.functions.values import utc_date
from civiclake.plans.deliveries import SUMMARY_SCHEMA, add_delivery, distinct_counts, distinct_counts_by_delivery
from civiclake.plans.market import half_year, register_lines
from civiclake.sources import store
from civiclake.sources.tables import SALES, read_text


def test_counts_are_close_for_every_range(spark, small_dir):
    lines = register_lines(read_text(spark, small_dir, SALES))
    half = half_year(utc_date("landed_at"))
    exact = lines.select(half.alias("half"), "id_mutation", "id_parcelle").distinct().toPandas()
    halves = sorted(exact.half.unique())
    found = {(r.from_half, r.to_half): r for r in distinct_counts_by_delivery(spark, small_dir).collect()}
    assert found.keys() == {(a, b) for a in halves for b in halves if a <= b}
    for (a, b), row in found.items():
        part = exact[(exact.half >= a) & (exact.half <= b)]
        for estimate, n in ((row.sales_approx, part.id_mutation.nunique()), (row.parcels_approx, part.id_parcelle.nunique())):
            assert abs(estimate - n) <= max(0.05 * n, 1)


def test_a_delivery_added_again_changes_nothing(spark, tiny_dir):
    raw, root = read_text(spark, tiny_dir, SALES), tempfile.mkdtemp(prefix="civiclake-test-deliveries-")
    early = F.col("landed_at") < F.lit("2019-10-01")  # within a half-year
    results = []
    for part in (raw.where(early), raw.where(early), raw.where(~early), raw):
        add_delivery(spark, part, root)
        results.append({tuple(r) for r in distinct_counts(store.read_current(spark, root)).collect()})
    assert results[0] == results[1] and results[2] == results[3]
    whole = {r for r in results[0] if r[1] < max(r[1] for r in results[0])}
    assert whole and whole <= results[2]
    assert distinct_counts(spark.createDataFrame([], SUMMARY_SCHEMA)).count() == 0
