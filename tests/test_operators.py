"""Operators checked against brute force, exact counts or their stated laws."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from civiclake.operators.dedup import content_dedup
from civiclake.operators.graph import bipartite_components
from civiclake.plans import market, parcels
from civiclake.plans.sales import enrich_sales
from civiclake.sources.tables import SALES, read_landed, read_text, with_missing_as_null

R = 6371008.8


def haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(a, 1.0)))


def random_points(rng, n, spread):
    return [(2.35 + rng.uniform(-spread, spread), 48.85 + rng.uniform(-spread, spread)) for _ in range(n)]


def union_find_components(edges):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_right = {}
    for left, right in edges:
        find(left)
        if right in by_right:
            ra, rb = find(left), find(by_right[right])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            by_right[right] = left
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_components_match_union_find_on_a_chain(spark):
    # a long chain m0 - p0 - m1 - p1 - ... plus isolated sales
    edges = [(f"m{i:03d}", f"p{i}") for i in range(60)] + [(f"m{i + 1:03d}", f"p{i}") for i in range(59)]
    edges += [("z1", "q1"), ("z2", "q2"), ("z2", "q2")]
    df = spark.createDataFrame(edges, "m string, p string")
    got = {r.m: (r.component, r.component_size) for r in bipartite_components(df, "m", "p").collect()}
    assert got == union_find_components(edges)


def test_components_match_union_find_on_the_register(spark, tiny_dir):
    raw = read_landed(spark, tiny_dir, SALES)
    got = {r.id_mutation: (r.component, r.component_size)
           for r in parcels.mutation_components(raw).collect()}
    header = {c: c for c in raw.columns}
    rows = raw.select("id_mutation", "id_parcelle", *[c for c in raw.columns if c not in ("id_mutation", "id_parcelle")]).collect()
    edges = [(r.id_mutation, r.id_parcelle) for r in rows
             if r.id_mutation is not None and r.id_parcelle is not None
             and not all(r[c] == header[c] for c in raw.columns if c not in ("line_no", "landed_at"))]
    assert got == union_find_components(edges)


def test_content_dedup_is_idempotent(spark, tiny_dir):
    raw = read_landed(spark, tiny_dir, SALES)
    once = content_dedup(raw)
    twice = content_dedup(once.drop("copies"))
    assert once.count() == twice.count()
    assert twice.agg(F.max("copies")).first()[0] == 1


def test_stratified_sample_is_a_reproducible_sub_multiset(spark, small_dir):
    a = market.sales_stratified_sample(spark, small_dir)
    b = market.sales_stratified_sample(spark, small_dir)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    population = enrich_sales(read_text(spark, small_dir, SALES)).where("arrondissement IS NOT NULL")
    assert a.columns == population.columns
    assert a.exceptAll(population).count() == 0
    n = population.count()
    assert 0.005 * n <= len(rows_a) <= 0.015 * n
    # Storing the table in another way gives the same sample.
    moved = read_text(spark, small_dir, SALES).repartition(5).orderBy(F.desc("line_no"))
    again = market.stratified_sample(enrich_sales(moved, keep=("line_no",)))
    assert rows_a == sorted(map(tuple, again.collect()), key=str)


def test_approx_distinct_within_five_percent(spark, small_dir):
    approx = market.approx_distinct_mutations(spark, small_dir)
    exact = enrich_sales(read_text(spark, small_dir, SALES)).where(
        "arrondissement IS NOT NULL AND annee IS NOT NULL"
    ).groupBy("arrondissement", "annee").agg(F.count_distinct("id_mutation").alias("exact"))
    for r in approx.join(exact, ["arrondissement", "annee"]).collect():
        assert abs(r.mutations_approx - r.exact) <= 0.05 * r.exact
        assert 1 <= r.mutations_approx <= r.rows


def test_quantiles_are_ordered_values_of_the_group(spark, small_dir):
    q = market.price_m2_quantiles_approx(spark, small_dir)
    enriched = enrich_sales(read_text(spark, small_dir, SALES)).where("arrondissement IS NOT NULL AND annee IS NOT NULL")
    values = {}
    for r in enriched.select("arrondissement", "prix_m2").collect():
        values.setdefault(r.arrondissement, []).append(r.prix_m2)
    for r in q.collect():
        vals = sorted(values[r.arrondissement])
        n = len(vals)
        assert r.n == n
        for qq, v in zip((0.1, 0.25, 0.5, 0.75, 0.9), (r.p10, r.p25, r.p50, r.p75, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - qq * n) for k in ranks) <= max(0.01 * n, 1)


def test_no_python_evaluation_and_no_shuffle_in_row_jobs(spark, tiny_dir):
    from civiclake.plans import housing, sales
    from civiclake.sources.tables import HOUSING

    def unsplit(name):
        return with_missing_as_null(read_landed(spark, tiny_dir, name))

    for df in (sales.clean_sales(unsplit(SALES)), sales.enrich_sales(unsplit(SALES)),
               housing.clean_programmes(unsplit(HOUSING)), housing.clean_programmes_wide(unsplit(HOUSING))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_data_dir_is_set():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_exact_median_and_ranks_with_a_hot_group(spark):
    import statistics

    from civiclake.operators.aggregate import exact_median, with_rank

    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [("small", v) for v in (5.0, 1.0, 3.0, 3.0)] + [("one", 7.0)] + [("nulls", None)]
    rows += [(None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}
    ranked = with_rank(df.where("v IS NOT NULL"), ["g"], "v").collect()
    for r in ranked:
        vs = groups[r.g]
        assert r.rank_asc == 1 + sum(1 for x in vs if x < r.v)
        assert r.group_size == len(vs)


def test_residential_filters_reach_the_parquet_scan(spark, tiny_dir):
    from civiclake.plans import housing, sales

    for df in (sales.sales_enriched(spark, tiny_dir), housing.housing_programmes(spark, tiny_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
        assert scan and "GreaterThanOrEqual(code_postal,75001)" in scan[0], scan
        assert "LessThan(code_postal,75021)" in scan[0]
