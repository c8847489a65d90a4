"""Find credentials in documents, and link the parts of those that come in several.

Assigned values, access keys and long hexadecimal runs count as secrets on their own.
Weaker signs do not: a short password, a bare 40-character key, a user name or an address
is reported only where a part that completes it stands within ``SCOPE`` characters.

The parts are joined on cells of ``SCOPE`` characters.  For each cell, document and role
only the first and the last position are kept, which is enough to tell whether a
neighbouring cell holds a part in scope, so thousands of parts side by side stay thousands
of rows.  Everything is built from DataFrame functions.

Defined results for odd rows: a null text is an empty one; equal rows get equal results;
rows that share a ``doc_id`` but not their text are told apart.  Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.session import materialize

SCOPE = 300
AT_ONCE = 256

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
BARE_KEY = (
    r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
    r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
)
USER = r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}"""
ADDRESS = r"""(?i:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]+"""

# In the order in which spans that begin together are listed; the first three stand alone.
KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1, most: int = 2**31 - 1) -> Column:
    """Matches of ``pattern`` as spans in code points, kept if ``group`` has a fitting length.

    Splitting at the matches gives the text between them, and adding up the lengths of both
    gives the positions.  They are added up ``AT_ONCE`` at a time, as growing one long array
    by single spans would take quadratic time.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    lengths = F.zip_with(
        F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda b, m: F.struct(F.length(b).alias("gap"), F.length(m).alias("width"))),
        values,
        lambda x, v: F.struct(x["gap"].alias("gap"), x["width"].alias("width"), F.length(v).alias("size")),
    )
    number = KINDS.index(kind)
    span = "struct<start:int,kind:int,end:int,size:int>"

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["width"]
        found = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), x["size"].alias("size"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(found)).alias("spans"))

    def add_part(done: Column, part: Column) -> Column:
        empty = F.struct(done["at"].alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
        found = F.aggregate(part, empty, add)
        return F.struct(found["at"].alias("at"), F.concat(done["parts"], F.array(found["spans"])).alias("parts"))

    starts = F.sequence(F.lit(1), F.size(matches), F.lit(AT_ONCE))
    parts = F.transform(starts, lambda s: F.slice(lengths, s, F.lit(AT_ONCE)))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("parts"))
    found = F.filter(F.flatten(F.aggregate(parts, none, add_part)["parts"]), lambda x: x["size"].between(least, most))
    short = F.transform(found, lambda x: F.struct(x["start"], x["kind"], x["end"])).cast(SPANS)
    return F.when(text.rlike(pattern), short).otherwise(F.array().cast(SPANS))


def _parts(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, base (spans that stand alone) and weak (those that need company)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = (
        _spans(text, ASSIGN, "assign", group=1, least=12),
        _spans(text, ACCESS, "access", least=18),
        _spans(text, HEX, "hex"),
    )
    weak = (
        _spans(text, ASSIGN, "secret", group=1, least=6, most=11),
        _spans(text, BARE_KEY, "secret"),
        _spans(text, USER, "identifier"),
        _spans(text, ADDRESS, "endpoint"),
    )
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.array_sort(F.concat(*base)).alias("base"),
        F.concat(*weak).alias("weak"),
    )


def _linked(parts: DataFrame) -> DataFrame:
    """doc_id, text_hash and the weak spans that a complementary part completes."""
    kind = F.col("span.kind")
    role = F.element_at(F.array(*(F.lit(ROLES.get(k, k)) for k in KINDS)), kind + 1)
    spread = (
        parts.where(F.size("weak") > 0)
        .select("doc_id", "text_hash", F.explode(F.concat("base", "weak")).alias("span"))
        .select("*", role.alias("role"), F.floor(F.col("span.start") / SCOPE).alias("cell"))
    )
    ends = spread.groupBy("doc_id", "text_hash", "cell", "role").agg(
        F.min("span.start").alias("first"), F.max("span.start").alias("last")
    )
    near = ends.select(
        F.col("doc_id").alias("near_id"),
        F.col("text_hash").alias("near_hash"),
        F.col("role").alias("near_role"),
        "first",
        "last",
        F.explode(F.array(F.col("cell") - 1, "cell", F.col("cell") + 1)).alias("near_cell"),
    )
    completes = F.expr("(role = 'secret') != (near_role = 'secret')")
    in_scope = (F.col("first") <= F.col("span.start") + SCOPE) & (F.col("last") >= F.col("span.start") - SCOPE)
    return (
        spread.where(kind >= len(ROLES))
        .join(near, F.expr("doc_id <=> near_id and text_hash = near_hash and cell = near_cell"))
        .where(completes & in_scope)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("span").alias("linked"))
        .select(F.col("doc_id").alias("linked_id"), F.col("text_hash").alias("linked_hash"), "linked")
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, ``base`` and ``spans`` of every document, as arrays of (start, kind, end).

    ``base`` are the spans that stand alone and ``spans`` also has the linked ones, each in
    order of position.  Kinds are places in ``KINDS``; positions are code points and ``end``
    is the one after the last.
    """
    parts = materialize(_parts(docs))
    linked = F.coalesce("linked", F.array().cast(SPANS))
    return parts.join(_linked(parts), F.expr("doc_id <=> linked_id and text_hash = linked_hash"), "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", linked)).alias("spans")
    )


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ","
    )


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == KINDS.index(kind))).cast("long")
