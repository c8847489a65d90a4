"""Sales-market analytics over the enriched sales and the raw register.

Every query here is a chain of DataFrame operations that Spark plans as
partial aggregation, one shuffle on the group keys and, where needed, a
window over an already aggregated (small) table.  No query orders or ranks a
whole group of input rows inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.codes import is_paris_postal, postal_suffix_int
from civiclake.functions.values import (
    month_start,
    to_date_ymd,
    to_locale_number,
    utc_date,
)
from civiclake.operators.aggregate import exact_median, with_rank
from civiclake.operators.joins import join_null_safe
from civiclake.operators.dedup import content_dedup, distinct_lines
from civiclake.operators.filters import all_null
from civiclake.plans.sales import (
    HOUSING_PREMISES,
    PRICE_M2_BOUNDS,
    SALE_NATURES,
    SURFACE_BOUNDS,
    enrich_sales,
    read_residential_sales,
    unit_price,
)
from civiclake.session import materialize
from civiclake.sources.tables import (
    SALES,
    read_landed,
    read_text,
    source_columns,
    with_missing_as_null,
)


def _keyed(enriched: DataFrame, *keys: str) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return enriched.where(cond)


def header_line(df: DataFrame) -> F.Column:
    """True when every source field holds its own column name."""
    cond = F.lit(True)
    for c in source_columns(df):
        cond = cond & F.coalesce(F.col(f"`{c}`") == F.lit(c), F.lit(False))
    return cond


def register_lines(raw: DataFrame) -> DataFrame:
    """Distinct line numbers of the register without blank and header lines.

    Copies of a line are equal, so the filter runs first, where the file is read.
    """
    return distinct_lines(raw.where(~all_null(source_columns(raw)) & ~header_line(raw)))


# ------------------------------------------------------------ aggregates


def distinct_mutations_approx(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct sales per (district, year).

    HyperLogLog++ sketches merge across tasks, so memory per group stays
    fixed however large the group is.  The estimate is clamped into the
    feasible range [1, rows] when the group has a sale id.
    """
    agg = _keyed(enriched, "arrondissement", "annee").groupBy("arrondissement", "annee").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id_mutation", rsd).alias("_approx"),
        F.count("id_mutation").alias("_ids"),
    )
    approx = F.when(
        F.col("_ids") > 0, F.least(F.greatest(F.col("_approx"), F.lit(1)), F.col("rows"))
    ).otherwise(F.col("_approx"))
    return agg.select("arrondissement", "annee", "rows", approx.cast("bigint").alias("mutations_approx"))


def top_streets(raw_text: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` streets with the most register lines (exact counts).

    The count per street is a partial aggregate; the final top-k is a
    map-side ``TakeOrderedAndProject`` that moves ``k`` rows per task.
    """
    lines = register_lines(raw_text).where(F.col("adresse_nom_voie").isNotNull())
    return (
        lines.groupBy("adresse_nom_voie")
        .agg(F.count(F.lit(1)).alias("lines_approx"))
        .orderBy(F.col("lines_approx").desc(), F.col("adresse_nom_voie").asc())
        .limit(k)
    )


def market_mix(raw_text: DataFrame) -> DataFrame:
    """Paris register lines and distinct sales per (year, kind of transaction)."""
    date = to_date_ymd("date_mutation")
    lines = distinct_lines(raw_text.where(is_paris_postal("code_postal") & date.isNotNull()))
    return lines.groupBy(F.year(date).alias("annee"), "nature_mutation").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("id_mutation").alias("mutations"),
    )


def price_stats(enriched: DataFrame) -> DataFrame:
    """Price per m² statistics per (district, year, kind of premises)."""
    keys = ["arrondissement", "annee", "type_local"]
    rows = _keyed(enriched, "arrondissement", "annee")
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("id_mutation").alias("mutations"),
        F.avg("prix_m2").alias("mean_prix_m2"),
        F.min("prix_m2").alias("min_prix_m2"),
        F.max("prix_m2").alias("max_prix_m2"),
        F.sum("surface_reelle_bati").alias("surface"),
    )
    med = exact_median(rows, keys, "prix_m2", "median_prix_m2")
    return join_null_safe(stats, med, keys, "left").select(
        *keys, "sales", "mutations", "median_prix_m2", "mean_prix_m2", "min_prix_m2", "max_prix_m2", "surface"
    )


def price_quantiles_approx(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of price per m² per district.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size) and merges sketches across tasks.
    """
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    agg = _keyed(enriched, "arrondissement", "annee").groupBy("arrondissement").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("prix_m2", qs, accuracy).alias("_q"),
    )
    return agg.select(
        "arrondissement",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p10", "p25", "p50", "p75", "p90"])],
    )


def monthly_volume(enriched: DataFrame) -> DataFrame:
    """Monthly sales, distinct sales, traded value and median surface per district.

    A sale's price repeats on each of its lot rows, so the value first takes
    the greatest price per (month, district, sale) and then sums over sales.
    """
    rows = _keyed(enriched, "date_mutation", "arrondissement").withColumn(
        "month", month_start("date_mutation")
    )
    stats = rows.groupBy("month", "arrondissement").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("id_mutation").alias("mutations"),
    )
    med = exact_median(rows, ["month", "arrondissement"], "surface_reelle_bati", "median_surface")
    stats = join_null_safe(stats, med, ["month", "arrondissement"], "left")
    per_sale = (
        rows.where(F.col("id_mutation").isNotNull())
        .groupBy("month", "arrondissement", "id_mutation")
        .agg(F.max("valeur_fonciere").alias("_price"))
        .groupBy("month", "arrondissement")
        .agg(F.sum("_price").alias("value"))
    )
    return stats.join(per_sale, ["month", "arrondissement"], "left").select(
        "month", "arrondissement", "sales", "mutations", "value", "median_surface"
    )


def typology_pivot(enriched: DataFrame) -> DataFrame:
    """Sales per district pivoted by room class, one count column per class."""
    classes = {"T1": "t1", "T2": "t2", "T3": "t3", "T4": "t4", "T5+": "t5_plus"}
    counts = [
        F.count(F.when(F.col("typologie") == label, F.lit(1))).alias(name)
        for label, name in classes.items()
    ]
    return _keyed(enriched, "arrondissement").groupBy("arrondissement").agg(
        *counts,
        F.count(F.when(F.col("typologie").isNull(), F.lit(1))).alias("unclassified"),
        F.count(F.lit(1)).alias("total"),
    )


def top_sales(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The dearest sales per m² in each (district, year): rank <= k, ties kept.

    ``rank`` under a ``<= k`` filter is planned with a partial window group
    limit, so each task keeps at most its own top rows per group before the
    shuffle.
    """
    w = Window.partitionBy("arrondissement", "annee").orderBy(F.col("prix_m2").desc())
    return (
        _keyed(enriched, "arrondissement", "annee")
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select(
            "arrondissement", "annee", "rank", "id_mutation", "date_mutation",
            "type_local", "surface_reelle_bati", "valeur_fonciere", "prix_m2",
        )
    )


def price_rank(enriched: DataFrame) -> DataFrame:
    """Each sale's rank and percentile of price per m² within its (district, year)."""
    keyed = materialize(
        _keyed(enriched, "arrondissement", "annee").select(
            "id_mutation", "date_mutation", "arrondissement", "annee", "prix_m2"
        )
    )
    ranked = with_rank(keyed, ["arrondissement", "annee"], "prix_m2")
    pct = F.when(
        F.col("group_size") > 1, (F.col("rank_asc") - 1) / (F.col("group_size") - 1)
    ).otherwise(F.lit(0.0))
    return ranked.select(
        "id_mutation", "date_mutation", "arrondissement", "annee", "prix_m2",
        "rank_asc", pct.alias("pct"), F.col("group_size").cast("bigint"),
    )


def yearly_medians(enriched: DataFrame) -> DataFrame:
    """Sales and exact median price per m² per (district, year)."""
    keys = ["arrondissement", "annee"]
    rows = _keyed(enriched, *keys)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"))
    return join_null_safe(counts, exact_median(rows, keys, "prix_m2", "median_prix_m2"), keys, "left")


def year_over_year(enriched: DataFrame) -> DataFrame:
    """Median price per m² per (district, year) against the same district a year before."""
    cur = yearly_medians(enriched)
    prev = cur.select(
        "arrondissement",
        (F.col("annee") + 1).alias("annee"),
        F.col("median_prix_m2").alias("prev_median"),
    )
    out = cur.join(prev, ["arrondissement", "annee"], "left")
    return out.select(
        "arrondissement", "annee", "sales", "median_prix_m2", "prev_median",
        F.when(F.col("prev_median").isNotNull(), F.col("median_prix_m2") / F.col("prev_median") - 1)
        .alias("change"),
    )


def rolling_12m(enriched: DataFrame) -> DataFrame:
    """Trailing twelve-month count and mean price per m² per district and month.

    Rows are first reduced to one row per (district, month); the trailing
    window then runs over month numbers with a range frame, so months without
    sales are simply absent from the frame.
    """
    monthly = (
        _keyed(enriched, "date_mutation", "arrondissement")
        .withColumn("month", month_start("date_mutation"))
        .groupBy("arrondissement", "month")
        .agg(
            F.count(F.lit(1)).alias("sales_month"),
            F.sum("prix_m2").alias("_sum"),
            F.count("prix_m2").alias("_n"),
        )
        .withColumn("_m", F.year("month") * 12 + F.month("month"))
    )
    w = Window.partitionBy("arrondissement").orderBy("_m").rangeBetween(-11, 0)
    return monthly.select(
        "arrondissement",
        "month",
        "sales_month",
        F.sum("sales_month").over(w).alias("sales_12m"),
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias("mean_prix_m2_12m"),
    )


def robust_outliers(enriched: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Sales whose price per m² is far from their (district, kind) median.

    ``robust_z = (x - med) / (1.4826 * mad)``, with ``mad`` the median absolute
    deviation; groups with ``mad = 0`` give null and are never flagged.  The
    per-group medians are small tables joined back to the rows.
    """
    keys = ["arrondissement", "type_local"]
    rows = materialize(
        _keyed(enriched, "arrondissement").select(
            "id_mutation", "date_mutation", "arrondissement", "type_local", "prix_m2"
        )
    )
    med = exact_median(rows, keys, "prix_m2", "med")
    dev = rows.join(med, keys, "left").withColumn("_dev", F.abs(F.col("prix_m2") - F.col("med")))
    mad = exact_median(dev, keys, "_dev", "mad")
    z = F.when(F.col("mad") != 0, (F.col("prix_m2") - F.col("med")) / (F.lit(1.4826) * F.col("mad")))
    scored = rows.join(med.join(mad, keys), keys, "left").withColumn("robust_z", z)
    return scored.where(F.abs(F.col("robust_z")) > threshold).select(
        "id_mutation", "date_mutation", "arrondissement", "type_local", "prix_m2", "med", "mad", "robust_z"
    )


def stratified_sample(enriched: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of each district's sales with a reproducible per-row draw.

    ``enriched`` carries ``line_no``.  The draw is a hash of the seed, the line number and the
    row's number among the copies of its line, so it does not depend on how the table is
    stored, and every row - repeated rows included - is drawn independently.
    """
    copy = F.row_number().over(Window.partitionBy("line_no").orderBy("line_no"))
    bits = F.xxhash64(F.lit(seed), "line_no", "_copy").bitwiseAND(F.lit((1 << 53) - 1))
    draw = bits / F.lit(float(1 << 53))
    return (
        _keyed(enriched, "arrondissement").withColumn("_copy", copy).where(draw < F.lit(fraction)).drop("_copy", "line_no")
    )


def mutation_summaries(raw_text: DataFrame) -> DataFrame:
    """One row per sale collapsing its lot lines, with consistency flags."""
    lines = register_lines(raw_text).where(F.col("id_mutation").isNotNull())
    price = to_locale_number("valeur_fonciere")
    date = to_date_ymd("date_mutation")
    agg = lines.select(
        "id_mutation", "line_no", "id_parcelle",
        to_locale_number("surface_reelle_bati").alias("_surface"),
        price.alias("_price"), date.alias("_date"),
    ).groupBy("id_mutation").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("id_parcelle").alias("parcels"),
        F.sum("_surface").alias("built_surface"),
        F.min("_price").alias("_pmin"),
        F.max("_price").alias("_pmax"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
    )
    return agg.select(
        "id_mutation", "lines", "parcels", "built_surface",
        F.when(F.col("_pmin") == F.col("_pmax"), F.col("_pmin")).alias("price"),
        F.coalesce(F.col("_pmin") != F.col("_pmax"), F.lit(False)).alias("price_conflict"),
        "first_date", "last_date",
        F.coalesce(F.col("first_date") != F.col("last_date"), F.lit(False)).alias("date_conflict"),
    )


def half_year(day: Column) -> Column:
    """The first day of the half-year that holds ``day``."""
    return F.make_date(F.year(day), F.when(F.month(day) <= 6, F.lit(1)).otherwise(F.lit(7)), F.lit(1))


def late_arrivals(raw_text: DataFrame) -> DataFrame:
    """Per landing half-year: rows, dated rows, rows landed over a year late, lag."""
    lines = register_lines(raw_text)
    landed_day = utc_date("landed_at")
    date = to_date_ymd("date_mutation")
    day_us = 86_400_000_000
    start_us = F.unix_date(date).cast("bigint") * F.lit(day_us)
    late = F.unix_micros("landed_at") - start_us > F.lit(365 * day_us)
    return (
        lines.select(half_year(landed_day).alias("landing_half"), date.alias("_d"), late.alias("_late"),
                     F.datediff(landed_day, date).alias("_lag"))
        .groupBy("landing_half")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("_d").alias("dated"),
            F.count(F.when(F.col("_d").isNotNull() & F.col("_late"), F.lit(1))).alias("late"),
            F.max("_lag").alias("max_lag_days"),
        )
        .select(
            "landing_half", "rows", "dated", "late",
            (F.col("rows") - F.col("dated")).alias("undated"), F.col("max_lag_days").cast("int"),
        )
    )


def revised_prices(enriched: DataFrame) -> DataFrame:
    """How each sale year's count and median price per m² change with later deliveries.

    One row per sale year and half-year in which some of its lines landed, over all lines
    landed by then.  ``enriched`` carries ``landed_at``.  Every line counts in its own and
    in each later half-year of its sale year, a number that the calendar bounds.
    """
    keys = ["annee", "landing_half"]
    lines = materialize(
        _keyed(enriched, "annee").select("annee", half_year(utc_date("landed_at")).alias("_landed"), "prix_m2")
    )
    halves = lines.select("annee", F.col("_landed").alias("landing_half")).distinct()
    by_then = lines.join(F.broadcast(halves), "annee").where("_landed <= landing_half")
    counts = by_then.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"))
    year = Window.partitionBy("annee")
    median = F.col("median_prix_m2")
    return counts.join(exact_median(by_then, keys, "prix_m2", "median_prix_m2"), keys).select(
        *keys,
        "sales",
        "median_prix_m2",
        (F.col("sales") / F.max("sales").over(year)).alias("share_of_final"),
        (median / F.lag(median).over(year.orderBy("landing_half")) - 1).alias("change"),
    )


def whole_sales(lines: DataFrame) -> DataFrame:
    """One row per purely residential sale, priced over all the dwellings it covers.

    A sale counts if every line is a Paris sale of a dwelling, an outbuilding or land, its
    prices agree, every dwelling has a surface, and the total lies within the bounds of
    the enriched sales.  ``lines`` has each line of the register once.
    """
    kind = F.col("type_local")
    dwelling = F.coalesce(kind.isin(*HOUSING_PREMISES), F.lit(False))
    sold = F.coalesce(is_paris_postal("code_postal") & F.col("nature_mutation").isin(*SALE_NATURES), F.lit(False))
    typed = lines.where(F.col("id_mutation").isNotNull()).select(
        "id_mutation",
        to_date_ymd("date_mutation").alias("date"),
        postal_suffix_int("code_postal").alias("district"),
        dwelling.alias("dwelling"),
        (sold & (dwelling | kind.isNull() | (kind == "Dépendance"))).alias("fits"),
        F.when(dwelling, F.coalesce(to_locale_number("surface_reelle_bati"), F.lit(0.0))).alias("surface"),
        to_locale_number("valeur_fonciere").alias("price"),
    )
    one_district = (F.count("district") == F.count(F.lit(1))) & (F.min("district") == F.max("district"))
    return (
        typed.groupBy("id_mutation")
        .agg(
            F.min("date").alias("date_mutation"),
            F.when(one_district, F.min("district")).alias("arrondissement"),
            F.count_if("dwelling").alias("dwellings"),
            F.sum("surface").alias("surface"),
            F.min("price").alias("valeur_fonciere"),
            (F.min("price") == F.max("price")).alias("_one_price"),
            F.bool_and("fits").alias("_fits"),
            F.min("surface").alias("_least"),
        )
        .where("_fits and _one_price and _least > 0")
        .withColumn("prix_m2", unit_price(F.col("valeur_fonciere"), F.col("surface")))
        .where(F.col("prix_m2").between(*PRICE_M2_BOUNDS) & F.col("surface").between(*SURFACE_BOUNDS))
        .drop("_fits", "_one_price", "_least")
    )


# ---------------------------------------------------------------- queries


def _enriched(spark: SparkSession, root: str, keep=()) -> DataFrame:
    return enrich_sales(read_residential_sales(spark, root), keep=keep)


def approx_distinct_mutations(spark: SparkSession, root: str) -> DataFrame:
    return distinct_mutations_approx(_enriched(spark, root))


def approx_top_streets(spark: SparkSession, root: str) -> DataFrame:
    return top_streets(read_text(spark, root, SALES))


def sales_market_mix(spark: SparkSession, root: str) -> DataFrame:
    return market_mix(read_text(spark, root, SALES))


def sales_content_dedup(spark: SparkSession, root: str) -> DataFrame:
    return content_dedup(read_landed(spark, root, SALES))


def price_m2_by_district_year(spark: SparkSession, root: str) -> DataFrame:
    return price_stats(_enriched(spark, root))


def price_m2_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return price_quantiles_approx(_enriched(spark, root))


def sales_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return monthly_volume(_enriched(spark, root))


def sales_typology_pivot(spark: SparkSession, root: str) -> DataFrame:
    return typology_pivot(_enriched(spark, root))


def top_sales_per_district_year(spark: SparkSession, root: str) -> DataFrame:
    return top_sales(_enriched(spark, root))


def sales_price_rank(spark: SparkSession, root: str) -> DataFrame:
    return price_rank(_enriched(spark, root))


def sales_yoy_district(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year(_enriched(spark, root))


def sales_rolling_12m(spark: SparkSession, root: str) -> DataFrame:
    return rolling_12m(_enriched(spark, root))


def price_robust_outliers(spark: SparkSession, root: str) -> DataFrame:
    return robust_outliers(_enriched(spark, root))


def sales_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return stratified_sample(_enriched(spark, root, keep=("line_no",)))


def mutation_summary(spark: SparkSession, root: str) -> DataFrame:
    return mutation_summaries(read_text(spark, root, SALES))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(read_text(spark, root, SALES))


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    return revised_prices(distinct_lines(_enriched(spark, root, keep=("line_no", "landed_at"))))


def whole_sale_prices(spark: SparkSession, root: str) -> DataFrame:
    return whole_sales(with_missing_as_null(content_dedup(read_landed(spark, root, SALES))))
