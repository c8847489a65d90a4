"""Social-housing programmes: silver programme tables and dwelling aggregates.

Programme rows are narrow transforms.  The aggregates shuffle once on
(district, year); with partial aggregation each task sends at most one row
per group, so a hot district cannot overload a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.codes import is_paris_postal, postal_suffix_int
from civiclake.functions.values import to_whole_number
from civiclake.operators.schema import q, rename_present, require_columns, select_present
from civiclake.sources.csv import has_column, read_export
from civiclake.sources.tables import HOUSING, read_landed, read_text, with_missing_as_null

# Display labels of the portal export and the canonical names they map to.
LABELS = {
    "Identifiant livraison": "id_programme",
    "Année du financement - agrément": "annee",
    "Arrondissement": "arrondissement",
    "Code postal": "code_postal",
    "Adresse du programme": "adresse",
    "Ville": "ville",
    "Bailleur social": "bailleur",
    "Mode de réalisation": "mode_realisation",
    "Nombre total de logements financés": "nb_total",
    "Dont nombre de logements PLA I": "nb_plai",
    "Dont nombre de logements PLUS": "nb_plus",
    "Dont nombre de logements PLUS CD": "nb_plus_cd",
    "Dont nombre de logements PLS": "nb_pls",
}

COUNTS = ("nb_total", "nb_plai", "nb_plus", "nb_plus_cd", "nb_pls")

# Columns of the programme table, in output order (each only if present).
PROGRAMME_COLUMNS = (
    "id_programme",
    "annee",
    "arrondissement",
    "code_postal",
    "adresse",
    "ville",
    "bailleur",
    "mode_realisation",
    *COUNTS,
)


def read_housing_export(spark: SparkSession, path: str, wide: bool = False) -> DataFrame:
    """Read a housing export, ``;`` first, ``,`` if the probe headers are absent.

    The narrow job probes the year or the postal header, the wide job the
    year header alone; display labels and canonical names both count.
    """
    year = ("Année du financement - agrément", "annee")
    postal = () if wide else ("Code postal", "code_postal")
    return read_export(spark, path, has_column(*year, *postal))


def _typed_programmes(df: DataFrame) -> DataFrame:
    """Rename, keep Paris postal codes and type year, district and counts in place."""
    df = rename_present(df, LABELS)
    cols = df.columns
    if "code_postal" in cols:
        df = df.where(is_paris_postal("code_postal"))
    typed = {}
    if "code_postal" in cols:
        typed["arrondissement"] = postal_suffix_int("code_postal")
    elif "arrondissement" in cols:
        typed["arrondissement"] = to_whole_number("arrondissement", "int")
    if "annee" in cols:
        typed["annee"] = to_whole_number("annee", "int")
    for c in COUNTS:
        if c in cols:
            typed[c] = to_whole_number(c, "bigint")
    return df.withColumns(typed) if typed else df


def clean_programmes(df: DataFrame, keep=()) -> DataFrame:
    """Paris programmes in up to thirteen canonical columns.

    Tolerant: absent columns are left out, but at least one must exist.  The
    district is the postal code's suffix when a postal code column exists,
    replacing the source district.  Restated programmes and repeated lines
    stay as separate rows.  ``keep`` names extra columns carried at the end.
    """
    renamed = rename_present(df, LABELS)
    if not any(c in renamed.columns for c in PROGRAMME_COLUMNS):
        raise ValueError(
            f"housing: none of the known columns {list(PROGRAMME_COLUMNS)}; found {df.columns}"
        )
    return select_present(_typed_programmes(df), (*PROGRAMME_COLUMNS, *keep))


def clean_programmes_wide(df: DataFrame) -> DataFrame:
    """Paris programmes keeping every column in place, with typed year, district
    and counts.  A district column is appended when the input has none."""
    out = _typed_programmes(df)
    return out


def aggregate_by_district_year(wide: DataFrame) -> DataFrame:
    """Funded dwellings per (district, year), ordered by year then district.

    Null keys are dropped; each count is the sum of its non-null values, 0 for
    a group with none.  Every row counts, restated programmes included.
    """
    require_columns(wide, ("annee", *COUNTS), "housing aggregate")
    if "arrondissement" not in wide.columns:
        raise ValueError(f"housing aggregate: needs code_postal or arrondissement; found {wide.columns}")
    keyed = wide.where(F.col("arrondissement").isNotNull() & F.col("annee").isNotNull())
    return (
        keyed.groupBy("arrondissement", "annee")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])
        .orderBy("annee", "arrondissement")
    )


def funding_mix(by_district_year: DataFrame) -> DataFrame:
    """Share of each funding class among the classified dwellings of each district."""
    classes = ("nb_plai", "nb_plus", "nb_plus_cd", "nb_pls")
    sums = by_district_year.groupBy("arrondissement").agg(
        *[F.sum(c).alias(c) for c in classes]
    )
    classified = sum((F.col(c) for c in classes[1:]), F.col(classes[0]))
    out = sums.withColumn("classified", classified.cast("bigint"))
    shares = [
        F.when(F.col("classified") != 0, F.col(c) / F.col("classified")).alias(f"share_{c[3:]}")
        for c in classes
    ]
    return out.select("arrondissement", "classified", *shares)


def cumulative_by_district(by_district_year: DataFrame) -> DataFrame:
    """Running total of dwellings per district across financing years.

    The window is partitioned by district, so the work spreads over at most
    the number of districts; each partition holds one row per year only.
    """
    w = Window.partitionBy("arrondissement").orderBy("annee").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return by_district_year.select(
        "arrondissement",
        "annee",
        "nb_total",
        F.sum("nb_total").over(w).cast("bigint").alias("cumulative_total"),
    )


def rollup_district_year(wide: DataFrame) -> DataFrame:
    """Dwellings per (district, year) with district subtotals and a grand total."""
    keyed = wide.where(F.col("arrondissement").isNotNull() & F.col("annee").isNotNull())
    agg = keyed.rollup("arrondissement", "annee").agg(
        F.coalesce(F.sum("nb_total"), F.lit(0)).cast("bigint").alias("nb_total"),
        F.coalesce(F.sum("nb_plai"), F.lit(0)).cast("bigint").alias("nb_plai"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("district_year"))
        .when(F.col("_gid") == 1, F.lit("district"))
        .otherwise(F.lit("all"))
    )
    rows = agg.select(level.alias("level"), "arrondissement", "annee", "nb_total", "nb_plai")
    # A rollup of no rows has no grand total either.
    total = keyed.agg(F.count("*").alias("_n")).where("_n = 0").select(
        F.lit("all"), F.lit(None).cast("int"), F.lit(None).cast("int"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    )
    return rows.union(total)


def top_landlords(programmes: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the landlords financing the most dwellings (rank <= k, ties kept)."""
    per = (
        programmes.where(F.col("annee").isNotNull() & F.col("bailleur").isNotNull())
        .groupBy("annee", "bailleur")
        .agg(
            F.coalesce(F.sum("nb_total"), F.lit(0)).cast("bigint").alias("dwellings"),
            F.count_distinct("id_programme").alias("programmes"),
        )
    )
    w = Window.partitionBy("annee").orderBy(F.col("dwellings").desc())
    return (
        per.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("annee", "rank", "bailleur", "dwellings", "programmes")
    )


def cast_failures(df: DataFrame) -> DataFrame:
    """Cells of kept programme rows whose text could not be typed.

    One row per (row, column) where the source cell holds a value but the
    typed value is null; the district's source cell is the postal suffix.
    """
    renamed = rename_present(df, LABELS)
    cols = renamed.columns
    kept = renamed.where(is_paris_postal("code_postal")) if "code_postal" in cols else renamed
    checks = []
    for c, dtype in (("annee", "int"), *[(c, "bigint") for c in COUNTS]):
        if c in cols:
            checks.append((c, q(c), to_whole_number(c, dtype)))
    if "code_postal" in cols:
        suffix = F.right(F.col("code_postal"), F.lit(2))
        checks.append(("arrondissement", suffix, postal_suffix_int("code_postal")))
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"), typed.isNull().alias("bad"))
            for name, raw, typed in checks
        ]
    )
    return (
        kept.select("line_no", F.explode(cells).alias("cell"))
        .where(F.col("cell.raw_value").isNotNull() & F.col("cell.bad"))
        .select("line_no", "cell.column_name", "cell.raw_value")
    )


def read_paris_housing(spark: SparkSession, root: str) -> DataFrame:
    """The landed programmes as text, narrowed at the scan to Paris postal codes.

    A code that starts with 75001-75020 lies in ``['75001', '75021')`` as text
    and no missing-value token does, so the range runs on the raw text, where
    Spark pushes it into the Parquet reader; the jobs still apply the exact rule.
    """
    raw = read_landed(spark, root, HOUSING)
    for name in ("code_postal", "Code postal"):
        if name in raw.columns:
            c = F.col(f"`{name}`")
            raw = raw.where((c >= F.lit("75001")) & (c < F.lit("75021")))
            break
    return with_missing_as_null(raw)


# ---------------------------------------------------------------- queries


def housing_programmes(spark: SparkSession, root: str) -> DataFrame:
    return clean_programmes(read_paris_housing(spark, root))


def housing_programmes_wide(spark: SparkSession, root: str) -> DataFrame:
    return clean_programmes_wide(read_paris_housing(spark, root))


def housing_by_district_year(spark: SparkSession, root: str) -> DataFrame:
    return aggregate_by_district_year(housing_programmes_wide(spark, root))


def housing_funding_mix(spark: SparkSession, root: str) -> DataFrame:
    return funding_mix(housing_by_district_year(spark, root))


def housing_cumulative_by_district(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_by_district(housing_by_district_year(spark, root))


def housing_rollup_district_year(spark: SparkSession, root: str) -> DataFrame:
    return rollup_district_year(housing_programmes_wide(spark, root))


def housing_by_landlord_top5(spark: SparkSession, root: str) -> DataFrame:
    return top_landlords(housing_programmes(spark, root), 5)


def housing_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    return cast_failures(read_paris_housing(spark, root))


# Programme fields compared between successive versions of a programme.
REVISION_FIELDS = ("annee", "arrondissement", "code_postal", "adresse", "ville", "bailleur",
                   "mode_realisation", *COUNTS)


def programme_revisions(raw_text: DataFrame) -> DataFrame:
    """Fields that changed between successive exports of the same programme.

    Each export's version of a programme is its last line in that export
    (greatest ``line_no`` at one ``landed_at``).  Versions are ordered by
    landing time per programme, a handful per programme, and each field whose
    text differs from the previous version (nulls equal) gives one row.
    """
    renamed = rename_present(raw_text, LABELS)
    fields = [c for c in REVISION_FIELDS if c in renamed.columns]
    versions = renamed.where(F.col("id_programme").isNotNull())
    w_export = Window.partitionBy("id_programme", "landed_at").orderBy(F.col("line_no").desc())
    per_export = (
        versions.withColumn("_rn", F.row_number().over(w_export)).where(F.col("_rn") == 1).drop("_rn")
    )
    w = Window.partitionBy("id_programme").orderBy("landed_at")
    paired = per_export.select(
        "id_programme",
        F.lag("landed_at").over(w).alias("from_landed_at"),
        F.col("landed_at").alias("to_landed_at"),
        *[F.lag(c).over(w).alias(f"_old_{c}") for c in fields],
        *[F.col(c).alias(f"_new_{c}") for c in fields],
    ).where(F.col("from_landed_at").isNotNull())
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_old_{c}").alias("old_value"),
                F.col(f"_new_{c}").alias("new_value"),
            )
            for c in fields
        ]
    )
    return (
        paired.select("id_programme", "from_landed_at", "to_landed_at", F.explode(changes).alias("c"))
        .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select("id_programme", "c.column_name", "from_landed_at", "to_landed_at", "c.old_value", "c.new_value")
    )


def housing_programme_revisions(spark: SparkSession, root: str) -> DataFrame:
    return programme_revisions(read_text(spark, root, HOUSING))
