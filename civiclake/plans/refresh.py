"""Silver refresh runs: rebuild, merge and incrementally load the silver tables.

Every run writes whole tables with overwrite semantics (or a new committed
version, for tables rebuilt from themselves), so a run stopped at any point
is repaired by running it again, and two runs give the same tables.  Row
counts are observed during the writes instead of by a second scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.dedup import distinct_lines, latest_version
from civiclake.plans.green import clean_green_spaces, read_green_export
from civiclake.plans.housing import (
    aggregate_by_district_year,
    clean_programmes,
    clean_programmes_wide,
    read_housing_export,
)
from civiclake.plans.sales import (
    read_residential_sales,
    ENRICHED_SCHEMA,
    clean_sales,
    enrich_sales,
    quarantine_sales,
    read_sales_export,
)
from civiclake.plans.schools import clean_schools, read_school_export
from civiclake.plans.waste import clean_waste_points, read_waste_export, state_history
from civiclake.sources import store
from civiclake.session import materialize, scratch_path
from civiclake.sources.csv import write_csv
from civiclake.sources.tables import (
    ELEMENTARY_SCHOOLS,
    GREEN_SPACES,
    HOUSING,
    MIDDLE_SCHOOLS,
    NURSERY_SCHOOLS,
    SALES,
    WASTE_POINTS,
    read_landed,
    read_text,
    with_missing_as_null,
)

Reader = Callable[[str], DataFrame]


def landed_reader(spark: SparkSession, root: str) -> Reader:
    """Bronze tables stored as landed Parquet tables under ``root``."""
    return lambda name: read_text(spark, root, name)


def csv_reader(spark: SparkSession, root: str) -> Reader:
    """Bronze tables stored as CSV folders ``root/<name>`` (delimiter probed per source)."""
    readers = {
        SALES: read_sales_export,
        HOUSING: read_housing_export,
        MIDDLE_SCHOOLS: read_school_export,
        ELEMENTARY_SCHOOLS: read_school_export,
        NURSERY_SCHOOLS: read_school_export,
        GREEN_SPACES: read_green_export,
        WASTE_POINTS: read_waste_export,
    }

    def read(name: str) -> DataFrame:
        df = readers[name](spark, f"{root.rstrip('/')}/{name}")
        if dict(df.dtypes).get("line_no") == "string":
            df = df.withColumn("line_no", F.col("line_no").try_cast("bigint"))
        return df

    return read


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Overwrite a silver table and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        write_csv(observed, path)
    else:
        observed.write.mode("overwrite").format(fmt).save(path)
    return int(obs.get["rows"])


def audit_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as one (table_name, rows) row per table.

    The counts are one global aggregate per table, combined in a single plan.
    """
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _report(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "job string, rows bigint")


# Jobs of the main refresh: name, bronze table and transform.
MAIN_JOBS: Mapping[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "sales_clean": (SALES, clean_sales),
    "housing_programmes": (HOUSING, clean_programmes),
    "schools_middle": (MIDDLE_SCHOOLS, lambda df: clean_schools(df, "middle schools")),
    "schools_elementary": (ELEMENTARY_SCHOOLS, lambda df: clean_schools(df, "elementary schools")),
    "schools_nursery": (NURSERY_SCHOOLS, lambda df: clean_schools(df, "nursery schools")),
    "green_spaces": (GREEN_SPACES, clean_green_spaces),
}


def refresh_silver(spark: SparkSession, read: Reader, silver_root: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild the six main silver tables from bronze; rows written per job.

    Jobs run one after the other; the first failure stops the run with its
    error.  Each table replaces its previous content.
    """
    rows = []
    for job, (table, transform) in MAIN_JOBS.items():
        out = transform(read(table))
        rows.append((job, write_table(out, f"{silver_root.rstrip('/')}/{job}", fmt)))
    return _report(spark, rows)


def refresh_sales_housing(spark: SparkSession, read: Reader, silver_root: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild enriched sales, wide programmes and the housing aggregate.

    The aggregate is computed from the programme table just written, so the
    two always agree, and it is written sorted by year then district.
    """
    root = silver_root.rstrip("/")
    rows = [("sales_enriched", write_table(enrich_sales(read(SALES)), f"{root}/sales_enriched", fmt))]
    wide_path = f"{root}/housing_programmes_wide"
    wide = clean_programmes_wide(read(HOUSING))
    rows.append(("housing_programmes_wide", write_table(wide, wide_path, "parquet")))
    written = spark.read.schema(wide.schema).parquet(wide_path)
    agg = aggregate_by_district_year(written)
    rows.append(("housing_by_district_year", write_table(agg, f"{root}/housing_by_district_year", fmt)))
    return _report(spark, rows)


def write_partitioned_by_year(enriched: DataFrame, path: str) -> DataFrame:
    """Write sales partitioned by ``annee`` (null in its own partition), replacing only
    the partitions present; returns rows per written partition, read back.

    The sales are computed once, and the rows of a year are gathered into few files.
    """
    enriched = materialize(enriched)
    enriched.hint("rebalance", "annee").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "annee"
    ).parquet(path)
    spark = enriched.sparkSession
    back = spark.read.schema(enriched.schema).parquet(path)
    present = enriched.select("annee").distinct()
    counts = back.groupBy("annee").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(present, counts["annee"].eqNullSafe(present["annee"]), "left_semi")


def refresh_drop_off_points(spark: SparkSession, read: Reader, silver_root: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild the silver table of food-waste drop-off points."""
    path = f"{silver_root.rstrip('/')}/food_waste_points"
    return _report(spark, [("food_waste_points", write_table(clean_waste_points(read(WASTE_POINTS)), path, fmt))])


# ------------------------------------------------------------ merges


def merge_latest(spark: SparkSession, state_root: str, batch: DataFrame, key: str) -> DataFrame:
    """Upsert a batch of raw rows into a current-state table by ``key``.

    The state keeps, per non-null key, the row with the greatest ``landed_at`` then
    ``line_no``.  That choice is commutative and idempotent, so merging batches in any
    order, or twice, gives the same state.  Only buckets that get a newer row are
    rewritten.  Returns the new state, to be read before the next merge.
    """
    version = F.struct("landed_at", "line_no")
    state = store.read_buckets(spark, state_root, batch.schema)
    latest = materialize(latest_version(batch, key).withColumn(store.BUCKET, store.bucket_of(key)))
    held = _same_buckets(state, latest).select(key, version.alias("_held"))
    newer = F.col("_held").isNull() | (version > F.col("_held"))
    news = materialize(latest.join(held, key, "left").where(newer).select(latest.columns))
    if news.isEmpty():
        return state.drop(store.BUCKET)
    rows = _same_buckets(state, news).unionByName(news)
    store.replace_buckets(latest_version(rows, key), state_root)
    return store.read_buckets(spark, state_root, batch.schema).drop(store.BUCKET)


def _same_buckets(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of ``table`` in buckets that occur in ``rows``; no other files are read."""
    buckets = [r[0] for r in rows.select(store.BUCKET).distinct().collect()]
    return table.where(F.col(store.BUCKET).isin(buckets))


def latest_programmes(state: DataFrame) -> DataFrame:
    """The silver programme table of a merged state: each programme's latest row,
    cleaned; a programme whose latest row fails the Paris filter is absent."""
    return clean_programmes(with_missing_as_null(state), keep=("landed_at",))


def landing_batches(df: DataFrame, unit: str = "year") -> list:
    """The landing periods of a table, oldest first (one small value per export)."""
    period = F.date_trunc(unit, F.col("landed_at"))
    return [r[0] for r in df.select(period.alias("p")).distinct().orderBy("p").collect()]


def in_batch(unit: str, start) -> F.Column:
    """Whether a row landed in the period, as a range that reaches the file scan."""
    landed = F.col("landed_at")
    return (landed >= F.lit(start)) & (landed < F.lit(start) + F.expr(f"interval 1 {unit}"))


def extend_history(spark: SparkSession, history_root: str, batch: DataFrame) -> DataFrame:
    """Add drop-off rows to the state-history table.

    The rows seen are kept beside the intervals, both in buckets by point.  Intervals are
    recomputed in the buckets that get new rows, which closes the open interval when the
    state changes and splits an old one when a row arrives late.  Batches may come in any
    order; adding one twice changes nothing.
    """
    root = history_root.rstrip("/")
    columns = ["pavda_idt", "pavda_etat", "landed_at", "line_no"]
    lines = distinct_lines(batch).where(F.col("pavda_idt").isNotNull()).select(columns)
    seen = store.read_buckets(spark, f"{root}/lines", lines.schema)
    lines = materialize(lines.withColumn(store.BUCKET, store.bucket_of("pavda_idt")))
    known = _same_buckets(seen, lines).select("line_no")
    news = materialize(lines.join(known, "line_no", "left_anti").select(*columns, store.BUCKET))
    intervals = state_history(news)
    if not news.isEmpty():
        rows = materialize(_same_buckets(seen, news).unionByName(news))
        found = state_history(rows).withColumn(store.BUCKET, store.bucket_of("pavda_idt"))
        # Intervals first: a run stopped in between finds the same new rows again.
        store.replace_buckets(found, f"{root}/intervals")
        store.replace_buckets(rows, f"{root}/lines")
    return store.read_buckets(spark, f"{root}/intervals", intervals.schema).drop(store.BUCKET)


# ------------------------------------------------------------ incremental sales


def committed_batches(spark: SparkSession, silver_root: str) -> list[int]:
    """Numbers of the committed load batches, oldest first."""
    marks = store.read_current(spark, f"{silver_root.rstrip('/')}/_batches")
    return [] if marks is None else [r.batch for r in marks.orderBy("batch").collect()]


Summaries = Mapping[str, Callable[[DataFrame], DataFrame]]

LINES_A_TASK = 500_000  # bounds the memory of a task that looks for repeated lines


def load_sales_increment(
    spark: SparkSession, delivered: DataFrame, silver_root: str, summaries: Summaries | None = None
) -> int:
    """Load the delivered sales lines that no earlier run has loaded.

    A line counts as loaded by its ``line_no``, whenever it landed, so deliveries may
    overlap and come in any order.  Copies of a line share ``landed_at``; only the loaded
    lines of the delivery's landing range are compared with it.  The new lines are written
    once, and the tables of the batch are made from that copy.  The batch is written to
    its own folder and becomes part of the silver table when the list of committed batches
    is rewritten; a run stopped before that leaves a folder that the rerun overwrites.
    Rejected lines go to the quarantine table with their reason.  ``summaries`` names further
    tables of the batch, each made from its enriched lines (with ``line_no`` and
    ``landed_at``).  Returns the lines loaded.
    """
    root = silver_root.rstrip("/")
    done = committed_batches(spark, root)
    n_lines, first, last = delivered.agg(F.count("*"), F.min("landed_at"), F.max("landed_at")).first()
    n_tasks = -(-n_lines // LINES_A_TASK)
    if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        delivered = delivered.repartition(n_tasks, "line_no")
    new = distinct_lines(delivered)
    if done:
        loaded = spark.read.parquet(*[f"{root}/_lines/batch={n}" for n in done])
        loaded = loaded.where(F.col("landed_at").between(F.lit(first), F.lit(last)))
        new = new.join(loaded.select("line_no"), "line_no", "left_anti")
    batch = done[-1] + 1 if done else 0
    text = with_missing_as_null(new)
    text.write.mode("overwrite").parquet(f"{root}/_lines/batch={batch}")
    text = spark.read.schema(text.schema).parquet(f"{root}/_lines/batch={batch}")
    if text.isEmpty():
        return 0
    n = write_table(enrich_sales(text, keep=("line_no",)), f"{root}/sales_enriched/batch={batch}")
    write_table(quarantine_sales(text), f"{root}/sales_quarantine/batch={batch}")
    for name, summary in (summaries or {}).items():
        write_table(summary(enrich_sales(text, keep=("line_no", "landed_at"))), f"{root}/{name}/batch={batch}")
    store.write_next(spark.createDataFrame([(x,) for x in [*done, batch]], "batch int"), f"{root}/_batches")
    return n


def read_batches(spark: SparkSession, silver_root: str, table: str, schema: str) -> DataFrame:
    """One table of the incremental load: every committed batch."""
    root = silver_root.rstrip("/")
    paths = [f"{root}/{table}/batch={n}" for n in committed_batches(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_loaded_sales(spark: SparkSession, silver_root: str) -> DataFrame:
    """The incrementally loaded silver sales."""
    return read_batches(spark, silver_root, "sales_enriched", "line_no bigint, " + ENRICHED_SCHEMA)


# ---------------------------------------------------------------- queries


def _scratch(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_silver(spark, landed_reader(spark, root), _scratch(spark, "silver"))


def sales_housing_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_sales_housing(spark, landed_reader(spark, root), _scratch(spark, "silver"))


def sales_silver_partitioned(spark: SparkSession, root: str) -> DataFrame:
    enriched = enrich_sales(read_residential_sales(spark, root))
    return write_partitioned_by_year(enriched, _scratch(spark, "sales-by-year"))


def housing_programmes_latest(spark: SparkSession, root: str) -> DataFrame:
    raw = read_landed(spark, root, HOUSING)
    state_root = _scratch(spark, "housing-state")
    state = None
    for start in landing_batches(raw):
        state = merge_latest(spark, state_root, raw.where(in_batch("year", start)), "id_programme")
    return latest_programmes(raw.limit(0) if state is None else state)


def pavda_points_latest_merged(spark: SparkSession, root: str) -> DataFrame:
    raw = read_landed(spark, root, WASTE_POINTS)
    state_root = _scratch(spark, "pavda-state")
    state = raw.limit(0)
    for start in landing_batches(raw, "month"):
        state = merge_latest(spark, state_root, raw.where(in_batch("month", start)), "pavda_idt")
    return state


def pavda_state_history_incremental(spark: SparkSession, root: str) -> DataFrame:
    raw = read_landed(spark, root, WASTE_POINTS)
    hist_root = _scratch(spark, "pavda-history")
    hist = state_history(raw.limit(0))
    for start in landing_batches(raw, "month"):
        hist = extend_history(spark, hist_root, raw.where(in_batch("month", start)))
    return hist


def sales_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    raw = read_landed(spark, root, SALES)
    silver_root = _scratch(spark, "sales-incremental")
    bounds = raw.groupBy(F.date_trunc("year", "landed_at").alias("p")).agg(
        F.max("landed_at").alias("upto")
    ).orderBy("p").collect()
    landed, before = F.col("landed_at"), None
    for row in bounds:
        delivered = raw.where(landed <= F.lit(row["upto"]))
        load_sales_increment(spark, delivered if before is None else delivered.where(landed > F.lit(before)), silver_root)
        before = row["upto"]
    if not bounds:
        return enrich_sales(with_missing_as_null(raw), keep=("line_no",))
    return read_loaded_sales(spark, silver_root)

