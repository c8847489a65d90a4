"""Property-sales register: the clean and enriched silver sales tables.

Both jobs are narrow transforms (filters and projections, no shuffle): on a
cluster each file split is cleaned where it is read, and the filters on
``code_postal``, ``nature_mutation`` and ``type_local`` run right above the
scan so that rejected rows never reach the rest of the plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.codes import is_paris_postal, postal_suffix, postal_suffix_int
from civiclake.functions.patterns import (
    HOUSING_PREMISES,
    PRICE_M2_BOUNDS,
    ROOM_CLASSES,
    SALE_NATURES,
    SURFACE_BOUNDS,
)
from civiclake.functions.values import to_date_ymd, to_locale_number, to_number
from civiclake.operators.filters import all_null, any_not_null, is_header_repeat
from civiclake.operators.schema import q, require_columns
from civiclake.sources.csv import has_column, read_export
from civiclake.sources.tables import (
    SALES,
    read_landed,
    read_text,
    source_columns,
    with_missing_as_null,
)

# Columns of the clean sales table, in output order (each only if the input has it).
CLEAN_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_postal",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
    "annee",
    "arrondissement",
)

# Columns the enriched job cannot run without.
ENRICHED_REQUIRED = (
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_postal",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
)

# Columns of the enriched sales table, in output order.
ENRICHED_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "annee",
    "arrondissement",
    "code_postal",
    "type_local",
    "typologie",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "valeur_fonciere",
    "prix_m2",
    "longitude",
    "latitude",
)

ENRICHED_SCHEMA = (
    "id_mutation string, date_mutation date, annee int, arrondissement int, "
    "code_postal string, type_local string, typologie string, "
    "surface_reelle_bati double, nombre_pieces_principales double, "
    "valeur_fonciere double, prix_m2 double, longitude double, latitude double"
)

_LOCALE_NUMBERS = ("valeur_fonciere", "surface_reelle_bati", "nombre_pieces_principales")


def read_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales CSV export: ``;`` first, ``,`` if ``valeur_fonciere`` is no header.

    Line breaks in quoted fields are honoured, which makes each file one split; a large
    register should be delivered in many files.
    """
    return read_export(spark, path, has_column("valeur_fonciere"), multi_line=True)


def room_class(rooms: Column) -> Column:
    """Room class of a number of main rooms: right-closed bins, else null."""
    expr = None
    for lo, hi, label in ROOM_CLASSES:
        cond = (rooms > lo) & (rooms <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def unit_price(price: Column, surface: Column) -> Column:
    """Price per square metre; null when either is null or the surface is 0."""
    return F.try_divide(price, F.when(surface != 0, surface))


def _residential(cols: Iterable[str]) -> list[Column]:
    """The Paris, sale and housing conditions for the columns that exist."""
    cols = set(cols)
    conds = []
    if "code_postal" in cols:
        conds.append(is_paris_postal("code_postal"))
    if "nature_mutation" in cols:
        conds.append(F.col("nature_mutation").isin(*SALE_NATURES))
    if "type_local" in cols:
        conds.append(F.col("type_local").isin(*HOUSING_PREMISES))
    return conds


def clean_sales(df: DataFrame) -> DataFrame:
    """Paris residential sales with typed amounts, date, year and text district.

    Tolerant: a filter or derived column whose source column is absent is
    skipped, and at least one known column must be present.  No outlier
    filter; rows with a null price stay, and repeated rows stay.
    """
    cols = df.columns
    if not any(c in cols for c in CLEAN_COLUMNS):
        raise ValueError(f"sales: none of the known columns {list(CLEAN_COLUMNS)}; found {cols}")
    conds = _residential(cols)
    if not conds:
        # Without a null-rejecting filter the blank-row check is needed; with
        # one it is implied, and leaving it out keeps column pruning intact.
        conds.append(any_not_null(source_columns(df)))
    if "valeur_fonciere" in cols:
        conds.append(~is_header_repeat("valeur_fonciere"))
    for cond in conds:
        df = df.where(cond)

    out = []
    for c in CLEAN_COLUMNS:
        if c not in cols and c not in ("annee", "arrondissement"):
            continue
        if c in _LOCALE_NUMBERS:
            out.append(to_locale_number(c).alias(c))
        elif c == "date_mutation":
            out.append(to_date_ymd("date_mutation").alias(c))
        elif c == "annee":
            if "date_mutation" in cols:
                out.append(F.year(to_date_ymd("date_mutation")).alias(c))
        elif c == "arrondissement":
            if "code_postal" in cols:
                out.append(postal_suffix("code_postal").alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


def typed_sales(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Every sales row with the enriched job's typed columns, before any filter.

    ``keep`` names extra input columns to carry along (``line_no`` ...).  The
    numbers are parsed once in a first projection; the room class and the
    unit price are derived from the parsed columns in a second one, so each
    pattern match runs once per cell.
    """
    require_columns(df, ENRICHED_REQUIRED, "sales")
    cols = df.columns
    keep = list(keep)
    none = F.lit(None)
    parsed = df.select(
        *[q(c) for c in keep],
        (q("id_mutation") if "id_mutation" in cols else none.cast("string")).alias("id_mutation"),
        to_date_ymd("date_mutation").alias("date_mutation"),
        postal_suffix_int("code_postal").alias("arrondissement"),
        q("code_postal"),
        q("type_local"),
        to_locale_number("surface_reelle_bati").alias("surface_reelle_bati"),
        to_locale_number("nombre_pieces_principales").alias("nombre_pieces_principales"),
        to_locale_number("valeur_fonciere").alias("valeur_fonciere"),
        (to_number("longitude") if "longitude" in cols else none.cast("double")).alias("longitude"),
        (to_number("latitude") if "latitude" in cols else none.cast("double")).alias("latitude"),
    )
    rooms = F.col("nombre_pieces_principales")
    return parsed.select(
        *keep,
        "id_mutation",
        "date_mutation",
        F.year("date_mutation").alias("annee"),
        "arrondissement",
        "code_postal",
        "type_local",
        room_class(rooms).alias("typologie"),
        "surface_reelle_bati",
        "nombre_pieces_principales",
        "valeur_fonciere",
        unit_price(F.col("valeur_fonciere"), F.col("surface_reelle_bati")).alias("prix_m2"),
        "longitude",
        "latitude",
    )


def _enriched_filter(price_col: str = "prix_m2", surface_col: str = "surface_reelle_bati") -> Column:
    lo, hi = PRICE_M2_BOUNDS
    slo, shi = SURFACE_BOUNDS
    return F.coalesce(F.col(price_col).between(lo, hi), F.lit(False)) & F.coalesce(
        F.col(surface_col).between(slo, shi), F.lit(False)
    )


def enrich_sales(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Paris residential sales with price per m², outlier bounds and room class.

    Requires the seven columns of ``ENRICHED_REQUIRED``.  One output row per
    kept input row: lot rows of one sale and repeated rows all stay, each
    dividing its own price by its own surface.  ``keep`` carries extra input
    columns (such as ``line_no``) in front of the output columns.
    """
    require_columns(df, ENRICHED_REQUIRED, "sales")
    keep = list(keep)
    filtered = df
    for cond in _residential(df.columns):
        filtered = filtered.where(cond)
    typed = typed_sales(filtered, keep)
    return typed.where(_enriched_filter()).select(*keep, *ENRICHED_COLUMNS)


def reject_reason(df: DataFrame) -> Column:
    """The first rule of the enriched job that a raw sales row fails, else null."""
    price = to_locale_number("valeur_fonciere")
    surface = to_locale_number("surface_reelle_bati")
    ppm = unit_price(price, surface)
    lo, hi = PRICE_M2_BOUNDS
    slo, shi = SURFACE_BOUNDS
    return (
        F.when(all_null(source_columns(df)), F.lit("blank"))
        .when(is_header_repeat("valeur_fonciere"), F.lit("header"))
        .when(~is_paris_postal("code_postal"), F.lit("postal"))
        .when(~F.coalesce(F.col("nature_mutation").isin(*SALE_NATURES), F.lit(False)), F.lit("nature"))
        .when(~F.coalesce(F.col("type_local").isin(*HOUSING_PREMISES), F.lit(False)), F.lit("type"))
        .when(~F.coalesce(ppm.between(lo, hi), F.lit(False)), F.lit("unit_price"))
        .when(~F.coalesce(surface.between(slo, shi), F.lit(False)), F.lit("surface"))
    )


def quarantine_sales(df: DataFrame) -> DataFrame:
    """Every sales row the enriched job rejects, with the first rule it fails."""
    require_columns(df, ENRICHED_REQUIRED, "sales")
    reason = reject_reason(df)
    return df.select("line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def residential_prefilter(columns: Iterable[str]) -> Column | None:
    """Conditions on the raw export text that every kept residential row meets.

    A Paris postal code (75001-75020 at the start) lies in ``['75001', '75021')``
    as text, and the kinds of sale and premises are fixed sets.  No missing-value
    token meets these conditions, so they can run on the raw text before the
    token mapping, where Spark pushes them into the Parquet scan (row groups
    whose statistics exclude them are skipped).  The jobs still apply their
    exact rules afterwards.
    """
    cols = set(columns)
    conds = []
    if "code_postal" in cols:
        conds.append((F.col("code_postal") >= F.lit("75001")) & (F.col("code_postal") < F.lit("75021")))
    if "nature_mutation" in cols:
        conds.append(F.col("nature_mutation").isin(*SALE_NATURES))
    if "type_local" in cols:
        conds.append(F.col("type_local").isin(*HOUSING_PREMISES))
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def read_residential_sales(spark: SparkSession, root: str) -> DataFrame:
    """The landed sales register as text, narrowed at the scan to rows that can be
    Paris residential sales."""
    raw = read_landed(spark, root, SALES)
    pre = residential_prefilter(raw.columns)
    return with_missing_as_null(raw.where(pre) if pre is not None else raw)


# ---------------------------------------------------------------- queries


def sales_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean silver sales from the landed sales register under ``root``."""
    return clean_sales(read_residential_sales(spark, root))


def sales_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Enriched silver sales from the landed sales register under ``root``."""
    return enrich_sales(read_residential_sales(spark, root))


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected sales rows and the first rule each fails."""
    return quarantine_sales(read_text(spark, root, SALES))
