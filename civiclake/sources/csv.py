"""CSV exports: tolerant reading with a delimiter probe, and the CSV sink.

Portal exports are headed UTF-8 CSV files separated by ``;`` or ``,``.  The
delimiter is decided from the header line alone (a cheap probe), then the file
is read once, in parallel, with every field as text and the missing-value
tokens read as null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.sources.tables import with_missing_as_null

_BOM = "\ufeff"  # byte-order mark some exports start with

# Options that keep text exactly as exported: RFC 4180 quoting with doubled
# quotes, no trimming, no type inference.  With several files, every header is
# checked against the first one, so files whose columns come in another order
# fail instead of being read by position.
_READ_OPTIONS = {
    "enforceSchema": "false",
    "header": "true",
    "escape": '"',
    "quote": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

# A return within a line, a line of blanks, or a byte-order mark: read alike only in whole files.
_NEEDS_WHOLE_FILE = f"(?s)\r.|^\\s*[ \t]\\s*$|^{_BOM}"

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def _reader(spark: SparkSession, sep: str, multi_line: bool):
    return spark.read.options(**_READ_OPTIONS).option("sep", sep).option(
        "multiLine", str(multi_line).lower()
    )


def _strip_bom(df: DataFrame) -> DataFrame:
    if df.columns and df.columns[0].startswith(_BOM):
        return df.toDF(df.columns[0][len(_BOM):], *df.columns[1:])
    return df


def header_columns(spark: SparkSession, path: str, sep: str) -> list[str]:
    """Column names of a CSV export read with the given delimiter."""
    cols = _reader(spark, sep, False).option("samplingRatio", "1").csv(path).columns
    if cols and cols[0].startswith(_BOM):
        cols = [cols[0][len(_BOM):], *cols[1:]]
    return cols


def read_csv_text(
    spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False
) -> DataFrame:
    """Read a headed CSV with every field as nullable text (missing tokens null).

    ``multi_line`` honours line breaks inside quoted fields; it makes each file
    one split, so leave it off for the large sales exports.
    """
    df = _strip_bom(_reader(spark, sep, multi_line).csv(path))
    return with_missing_as_null(df)


def reads_in_parts(spark: SparkSession, path: str) -> bool:
    """Whether every record of an export is one line, so that parts of a file can be read alone.

    A record with a line break in a quoted field begins with a line that has an odd number
    of quotes.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    whole = (quotes % 2 == 1) | line.rlike(_NEEDS_WHOLE_FILE)
    return not spark.read.option("lineSep", "\n").text(path).agg(F.bool_or(whole)).first()[0]


def has_column(*names: str) -> Callable[[list[str]], bool]:
    """Probe: at least one of the names is a header field."""
    return lambda cols: any(n in cols for n in names)


def has_width(n: int = 2) -> Callable[[list[str]], bool]:
    """Probe: the header has at least ``n`` fields."""
    return lambda cols: len(cols) >= n


def choose_delimiter(
    spark: SparkSession,
    path: str,
    probe: Callable[[list[str]], bool],
    candidates: Iterable[str] = (";", ","),
) -> str:
    """The first delimiter whose header passes the probe (the last one otherwise)."""
    candidates = list(candidates)
    for sep in candidates:
        try:
            cols = header_columns(spark, path, sep)
        except Exception as exc:  # unreadable file: surface it with its path
            raise RuntimeError(f"cannot read CSV export {path}: {exc}") from exc
        if probe(cols):
            return sep
    return candidates[-1]


def read_export(
    spark: SparkSession,
    path: str,
    probe: Callable[[list[str]], bool] = has_width(2),
    multi_line: bool | None = True,
) -> DataFrame:
    """Read a portal export: ``;`` first, ``,`` when the ``;`` header fails the probe.

    Without a choice of ``multi_line``, files are read whole only if a record needs it.
    """
    sep = choose_delimiter(spark, path, probe)
    if multi_line is None:
        multi_line = not reads_in_parts(spark, path)
    return read_csv_text(spark, path, sep=sep, multi_line=multi_line)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite a headed CSV table; null is written as an empty field."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).option("sep", sep).csv(path)
