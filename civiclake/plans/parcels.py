"""Parcel histories: repeat sales of a land parcel and sales linked through parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.aggregate import with_rank
from civiclake.operators.dedup import distinct_lines
from civiclake.operators.graph import bipartite_components
from civiclake.operators.sequence import with_neighbour
from civiclake.plans.market import header_line, mutation_summaries, register_lines
from civiclake.plans.sales import enrich_sales, read_residential_sales
from civiclake.session import materialize
from civiclake.sources.tables import SALES, read_landed, read_text


def parcel_sales(raw_text: DataFrame) -> DataFrame:
    """One row per (parcel, sale) among kept residential sales: date and mean price per m².

    Lines are counted once (redelivered copies dropped); rows without a
    parcel or a valid date are left out.
    """
    kept = enrich_sales(distinct_lines(raw_text), keep=("id_parcelle",))
    return (
        kept.where(F.col("id_parcelle").isNotNull() & F.col("date_mutation").isNotNull())
        .groupBy("id_parcelle", "id_mutation")
        .agg(F.min("date_mutation").alias("sale_date"), F.avg("prix_m2").alias("prix_m2"))
    )


def repeat_pairs(per_sale: DataFrame) -> DataFrame:
    """Consecutive sales of each parcel with the annualised change in price per m².

    Sales of a parcel are ordered by date, then sale id; the next sale is
    found with range-partitioned slices, so a parcel sold very often is still
    spread over many tasks.
    """
    nxt = with_neighbour(
        per_sale, ["id_parcelle"], ["sale_date", "id_mutation"],
        ["id_mutation", "sale_date", "prix_m2"], "next", "to_",
    ).where(F.col("to_exists"))
    days = F.datediff("to_sale_date", "sale_date")
    ratio = F.col("to_prix_m2") / F.col("prix_m2")
    change = F.when(days != 0, F.pow(ratio, F.lit(365.25) / days) - 1)
    return nxt.select(
        "id_parcelle",
        F.col("id_mutation").alias("from_mutation"),
        F.col("to_id_mutation").alias("to_mutation"),
        F.col("sale_date").alias("from_date"),
        F.col("to_sale_date").alias("to_date"),
        days.cast("int").alias("days"),
        F.col("prix_m2").alias("from_prix_m2"),
        F.col("to_prix_m2"),
        change.alias("annual_change"),
    )


def parcel_history(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Every parcel's sales in order, with dates, prices and days since the one before.

    ``lines`` link parcels to sales, and ``sales`` has one row per sale.  Undated sales come
    last.  Places come from exact ranks, so a parcel sold very often is spread over tasks.
    """
    links = lines.where(F.col("id_parcelle").isNotNull()).select("id_parcelle", "id_mutation").distinct()
    dated = links.join(sales, "id_mutation").select(
        "id_parcelle", "id_mutation", F.col("first_date").alias("sale_date"), "price",
        F.concat_ws(" ", F.coalesce(F.col("first_date").cast("string"), F.lit("~")), "id_mutation").alias("_order"),
    )
    ranked = with_rank(materialize(dated), ["id_parcelle"], "_order")
    numbered = materialize(ranked.withColumnRenamed("rank_asc", "sale_no"))
    before = numbered.select(
        "id_parcelle", (F.col("sale_no") + 1).alias("sale_no"), F.col("sale_date").alias("_previous")
    )
    return numbered.join(before, ["id_parcelle", "sale_no"], "left").select(
        "id_parcelle", "sale_no", "id_mutation", "sale_date", "price",
        F.datediff("sale_date", "_previous").alias("days_since_previous"),
    )


def mutation_components(raw: DataFrame) -> DataFrame:
    """Sales linked through shared parcels, directly or by chains, as components."""
    edges = raw.where(
        F.col("id_mutation").isNotNull() & F.col("id_parcelle").isNotNull() & ~header_line(raw)
    ).select("id_mutation", "id_parcelle")
    return bipartite_components(edges, "id_mutation", "id_parcelle")


# ---------------------------------------------------------------- queries


def repeat_sales_pairs(spark: SparkSession, root: str) -> DataFrame:
    return repeat_pairs(parcel_sales(read_residential_sales(spark, root)))


def parcel_mutation_components(spark: SparkSession, root: str) -> DataFrame:
    return mutation_components(read_landed(spark, root, SALES))


def sales_parcel_history(spark: SparkSession, root: str) -> DataFrame:
    raw = read_text(spark, root, SALES)
    lines = register_lines(raw).where(F.col("id_mutation").isNotNull())
    return parcel_history(lines, mutation_summaries(raw))
