"""Mix the sources of a corpus to target shares with Pareto order sampling.

Sources weigh 5, 2, 1, 5, 2, 1, ... in code-point order (null last) and share the
corpus's words by weight, but none may be repeated more than three times; what a small
source cannot take goes to the others by weight.  A source whose target is r times its
own size gives every document floor(r) whole copies.  The remaining fraction f is drawn
by Pareto order sampling: each document gets a random number u from its id and text and the
rank [u / (1 - u)] / [f / (1 - f)], and documents are taken in this order.  One that is larger
than the room left in the target is passed over.  One more document, whose size is nearest to
what is left in the end, closes the gap.

Defined results for odd rows: a null text has size 0; rows that share ``doc_id``
and text within a source share their random number and are taken together; an empty table gives an
empty mix.  Columns other than ``doc_id``, ``text`` and ``source`` are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.text import free_name
from civiclake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
ENOUGH = 0.001  # share of the words to draw that may be missing before the last document
CELLS = 4096  # slices of the rank scale whose words are summed before rows are ranked


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``draw``, a hash, of every document."""
    return docs.select("doc_id", "source", _words().alias("size"), _draw().alias("draw"))


def _words() -> Column:
    return F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")


def _draw() -> Column:
    return F.xxhash64("doc_id", "text")


def source_targets(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, one row per source.

    The shared level L gives each source min(max_copies * size, L * weight) and uses up
    all words.  A source is capped if raising L to its own cap would not yet use them up.
    """
    listed = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    cap = F.lit(max_copies) * F.col("source_size")
    by_cap = Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    through = by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_cap.rowsBetween(1, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    used = F.sum("cap").over(through) + F.col("cap_level") * F.coalesce(
        F.sum("weight").over(after), F.lit(0)
    )
    free = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(all_rows)
    taken = F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(all_rows), F.lit(0))
    return (
        listed.withColumns({"weight": weight, "cap": cap})
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(all_rows))
        .withColumn("capped", used < F.col("total"))
        .withColumn("level", (F.col("total") - taken) / free)
        .select(
            "source",
            "source_size",
            F.when(F.col("capped"), F.col("cap").cast("double"))
            .otherwise(F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .alias("target"),
        )
    )


def _pareto_rank(fraction: Column, draw: Column, seed: int) -> Column:
    """Random odds over inclusion odds, squeezed into (0, 1); 0.5 is the expected cut."""
    u = (F.pmod(F.xxhash64(F.lit(seed), draw), F.lit(2**52)) + 0.5) / float(2**52)
    odds, inclusion = u / (1 - u), fraction / (1 - fraction)
    return odds / (odds + inclusion)


def _next_cut(ranked: DataFrame, rooms: DataFrame) -> DataFrame:
    """``rooms`` with the last rank taken, the room left then, and the rank that did not fit.

    Only documents that fit into the room of their source and rank behind ``after`` count.
    The words of each slice of ranks are summed first, so only the documents of the one
    slice that holds the cut are sorted, however large a source is.
    """
    fitting = (
        ranked.alias("r")
        .join(F.broadcast(rooms).alias("c"), F.expr("r.source <=> c.source and rank > after and size <= room"))
        .select("r.*", "room")
    )
    so_far = Window.partitionBy("source").orderBy("cell")
    cells = (
        fitting.groupBy("source", "cell")
        .agg(F.sum("size").alias("words"), F.first("room").alias("room"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .where("before <= room")
    )
    edges = cells.where("before + words > room").select("source", "cell", "before")
    in_order = Window.partitionBy("source").orderBy("rank").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fits = F.col("through") <= F.col("room")
    cuts = (
        fitting.alias("r")
        .join(F.broadcast(edges).alias("c"), F.expr("r.source <=> c.source and r.cell = c.cell"))
        .select("r.*", "before")
        .withColumn("through", F.col("before") + F.sum("size").over(in_order))
        .groupBy("source")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("rank"))), F.min("cell") / CELLS).alias("last"),
            F.coalesce(F.max(F.when(fits, F.col("through"))), F.min("before")).alias("filled"),
            F.min(F.when(~fits, F.col("rank"))).alias("blocked"),
        )
    )
    totals = cells.groupBy("source").agg(F.sum("words").alias("words"))
    return (
        rooms.alias("m")
        .join(totals.alias("t"), F.expr("m.source <=> t.source"), "left")
        .join(cuts.alias("c"), F.expr("m.source <=> c.source"), "left")
        .select(
            "m.*",
            F.coalesce("last", F.lit(1.0)).alias("last"),
            (F.col("room") - F.coalesce("filled", "words", F.lit(0))).alias("left"),
            "blocked",
        )
    )


def _is_taken(rank: Column, size: Column, cuts: Column) -> Column:
    fits = F.exists(cuts, lambda c: (rank > c["after"]) & (rank <= c["last"]) & (size <= c["room"]))
    return F.coalesce(fits, F.lit(False))


def mixing_plan(sized: DataFrame, seed: int = 7, **options) -> DataFrame:
    """Per source: size, target, whole copies, the fraction drawn and the ranks taken.

    Each round of cuts goes on behind the document that did not fit, with those that still
    do.  The documents in the way get ever smaller, so few rounds are needed.
    """
    targets = source_targets(sized, **options)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = materialize(
        targets.withColumn("copies", F.floor(ratio + 1e-12))
        .withColumn("fraction", F.greatest(ratio - F.col("copies"), F.lit(0.0)))
        .withColumn("wanted", F.col("fraction") * F.col("source_size"))
    )
    rank = _pareto_rank(F.col("fraction"), F.col("draw"), seed)
    ranked = (
        sized.alias("d")
        .join(F.broadcast(sources).alias("s"), F.expr("d.source <=> s.source"))
        .where("fraction > 0 and size > 0")
        .select("s.source", "size", rank.alias("rank"))
        .withColumn("cell", F.floor(F.col("rank") * CELLS))
    )
    rooms = sources.where("fraction > 0").select("source", "wanted", F.lit(0.0).alias("after"), F.col("wanted").alias("room"))
    rounds = []
    while not rounds or not rooms.isEmpty():
        rounds.append(materialize(_next_cut(ranked, rooms)))
        rooms = rounds[-1].where(F.col("blocked").isNotNull() & (F.col("left") > ENOUGH * F.col("wanted"))).select(
            "source", "wanted", F.col("blocked").alias("after"), F.col("left").alias("room")
        )
    cuts = materialize(
        reduce(DataFrame.union, rounds)
        .groupBy("source")
        .agg(F.collect_list(F.struct("after", "last", "room")).alias("cuts"), F.min("left").alias("gap"))
    )
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (
        ranked.alias("r")
        .join(F.broadcast(cuts).alias("c"), F.expr("r.source <=> c.source and size < 2 * gap"))
        .where(~_is_taken(F.col("rank"), F.col("size"), F.col("cuts")))
        .groupBy("r.source", "rank")
        .agg(F.sum("size").alias("size"), F.first("gap").alias("gap"))
        .where(off < F.col("gap"))
        .groupBy("source")
        .agg(F.min_by("rank", F.struct(off, "rank")).alias("closing_rank"))
    )
    return (
        sources.alias("s")
        .join(cuts.alias("c"), F.expr("s.source <=> c.source"), "left")
        .join(closing.alias("l"), F.expr("s.source <=> l.source"), "left")
        .select("s.*", "cuts", "closing_rank")
    )


def with_copies(
    docs: DataFrame, plan: DataFrame, name: str, seed: int = 7, size: str = "size", draw: str = "draw"
) -> DataFrame:
    """``docs`` with a struct ``name``: copies taken, source_size and target of its source.

    ``size`` and ``draw`` name the columns that have what ``document_sizes`` gives.
    """
    fraction = F.col("p.fraction")
    rank = _pareto_rank(fraction, F.col(f"d.{draw}"), seed)
    drawn = (fraction > 0) & (
        _is_taken(rank, F.col(f"d.{size}"), F.col("p.cuts")) | rank.eqNullSafe(F.col("p.closing_rank"))
    )
    taken = F.struct(
        (F.col("p.copies") + drawn.cast("long")).alias("copies"),
        F.col("p.source_size"),
        F.col("p.target"),
    )
    return (
        docs.alias("d")
        .join(F.broadcast(plan).alias("p"), F.expr("d.source <=> p.source"))
        .select("d.*", taken.alias(name))
    )


def repeat_documents(docs: DataFrame, name: str, plan: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, columns unchanged."""
    size, draw = (free_name([*docs.columns, name], x) for x in ("size", "draw"))
    measured = docs.withColumns({size: _words(), draw: _draw()})
    copies = with_copies(measured, plan, name, size=size, draw=draw).where(f"`{name}`.copies > 0")
    times = F.explode(F.sequence(F.lit(1), F.col(f"`{name}`.copies").cast("int")))
    return copies.withColumn(name, times).drop(name, size, draw)
