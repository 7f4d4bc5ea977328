"""Mixing sources to target weights by random order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import unused_name, written

#: Steps of the histogram that narrows down where a source's sample ends.
STEPS = 1 << 14
#: Documents at the end of a sample of which one may be replaced to meet its words.
LAST = 100
#: Documents with more than this share of the words wanted from a source are drawn first.
LONG = 0.1


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float = 1.5, most_copies: float = 2.0
) -> DataFrame:
    """Adds ``target`` to (source, source_size): the words the mix takes from each.

    The targets add up to ``share`` of all sizes and follow ``weights``, which repeat
    over the sources in code point order (null last). None exceeds ``most_copies``
    times its source; what that cuts off goes to the others by weight. The
    windows see one row per source.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    rows = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    rows = rows.withColumn("most", most_copies * F.col("source_size"))
    # Sources reach their limit in the order of limit by weight. The level at which the
    # rest shares what is left rises until the first source that stays below its limit.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / weight_left)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_copies: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``, the
    times that the mix takes each document.

    A source that has to yield r times its words takes every document floor(r) times.
    The words still wanted, a share f of the source, come from a random order sample in
    which long documents are rarer: the odds that a document is in it fall in a straight
    line with its length, from at most f(2 - f) to at least f * f, such that f of all words
    are expected. Documents are ranked by their random odds divided by these inclusion
    odds (Pareto sampling) and taken in that order until the words are reached; one more
    document, which may replace one of the last, closes the gap. Those with more than a tenth of the
    wanted words are drawn first, with the same odds, and the others make up for them. A
    document longer than all words wanted can't be part of their sample; the others
    then have its share.

    Random numbers are a hash of id and text: reruns agree, and rows that repeat both
    are taken together. A null source is a source of its own; null and empty texts have
    size 0. Columns of ``docs`` with the names of new ones are replaced.

    The end of a sample is found in a histogram of rank and then within one of its
    steps, so no task ranks a whole source.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 11) + 0.5) / F.lit(float(1 << 53))
    size = word_count(F.col(text_col))
    rows = written(docs.select(F.col(source_col).alias("source"), size.alias("size"), draw.alias("draw")), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = written(_samples(rows, source_targets(totals, weights, share, most_copies), seed), "mix-plan")

    of, size_name, draw_name = (unused_name(docs, n) for n in ("of_source", "size", "draw"))
    plan = plan.withColumnRenamed("source", of)
    joined = docs.withColumns({size_name: size, draw_name: draw}).join(plan, F.col(source_col).eqNullSafe(F.col(of)))
    copies = F.col("whole") + _in_sample(F.col(size_name), F.col(draw_name)).cast("int")
    return joined.select(*docs.columns, size_name, "source_size", "target", copies.cast("int").alias("copies"))


def inclusion_odds(size: Column) -> Column:
    """How often a sample should hold a document of ``size`` words, given the share
    ``part`` of the source that it takes, its ``longest`` document and ``lean``, the mean
    of size by ``longest`` over all words, which keeps the expected words at ``part``."""
    part = F.col("part")
    return part + part * (1 - part) * (F.col("lean") - size / F.greatest("longest", F.lit(1)))


def _rank(size: Column, draw: Column) -> Column:
    """Random odds divided by inclusion odds, q, as q / (1 + q): from 0 to 1."""
    odds = inclusion_odds(size)
    ours, against = draw * (1 - odds), (1 - draw) * odds
    return ours / (ours + against)


def _in_sample(size: Column, draw: Column) -> Column:
    short = (size <= LONG * F.col("wanted")) & (_rank(size, draw) <= F.col("last")) & ~draw.eqNullSafe(F.col("dropped"))
    return F.coalesce((F.col("part") > 0) & (short | F.array_contains("picked", draw)), F.lit(False))


def _of_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with the plan of their source, which is one row each."""
    plan = plan.withColumnRenamed("source", "of")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _add(plan: DataFrame, found: DataFrame) -> DataFrame:
    """``plan`` with further columns per source, null where a source has none."""
    found = found.withColumnRenamed("source", "of")
    return plan.join(found, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _samples(rows: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Per source: whole copies, and what tells which documents are taken once more:
    the ``last`` rank and the draws of single documents that were ``picked``."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(ratio)).withColumn("wanted", (ratio - F.floor(ratio)) * F.col("source_size"))
    plan = written(plan, "mix-targets")
    fitting = _of_source(rows, plan).where("size <= wanted").groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("size").alias("fitting"), F.max("size").alias("longest"), F.sum(F.col("size").cast("double") * F.col("size")).alias("squares")
    )
    plan = _add(plan, fitting).withColumns({
        "part": F.when(F.col("fitting") > 0, F.least(F.col("wanted") / F.col("fitting"), F.lit(1.0))).otherwise(0.0),
        "lean": F.try_divide("squares", F.col("fitting") * F.col("longest")),
    })
    plan = written(plan.drop("fitting", "squares"), "mix-odds")
    plan = written(_add(plan, _long_ones(rows, plan, seed)), "mix-long")
    plan = plan.withColumn("gap", F.greatest(F.col("wanted") - F.coalesce("long_words", F.lit(0)), F.lit(0.0)))
    plan = written(_add(plan, _last_rank(rows, plan)), "mix-ends")
    plan = plan.withColumns({
        "last": F.coalesce("last", F.lit(0.0)),
        "gap": F.col("gap") - F.coalesce("words", F.lit(0)),
        "picked": F.coalesce("picked", F.array().cast("array<double>")),
        "dropped": F.lit(None).cast("double"),
    })
    plan = written(_add(plan, _last_ones(rows, plan)), "mix-last")
    # One document more, in place of one of the last or of none, closes the gap.
    off = lambda old: F.struct(F.abs(F.col("gap") + old["size"] - F.col("size")).alias("off"), old["draw"].alias("draw"))
    none = F.array(F.struct(F.lit(0).cast("long").alias("size"), F.lit(None).cast("double").alias("draw")))
    old = F.concat(none, F.coalesce("last_ones", F.array().cast("array<struct<size: bigint, draw: double>>")))
    others = _of_source(rows, plan).where(~_in_sample(F.col("size"), F.col("draw")) & (F.col("size") <= LONG * F.col("wanted")))
    fit = others.select("source", "draw", F.array_min(F.transform(old, off)).alias("fit"))
    plan = _add(plan, fit.groupBy("source").agg(F.min(F.struct("fit", "draw")).alias("best")))
    better = F.coalesce(F.col("best.fit.off") < F.col("gap"), F.lit(False))
    plan = plan.withColumns({
        "dropped": F.when(better, F.col("best.fit.draw")),
        "picked": F.when(better, F.concat("picked", F.array("best.draw"))).otherwise(F.col("picked")),
    })
    return plan.select("source", "source_size", "target", "whole", "wanted", "part", "lean", "longest", "last", "picked", "dropped")


def _last_ones(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, about ``LAST`` documents that were taken just before the end."""
    near = (F.col("rank") <= F.col("last")) & (F.col("rank") > F.col("last") - LAST / F.col("documents"))
    ranked = _of_source(rows, plan).where((F.col("part") > 0) & (F.col("size") <= LONG * F.col("wanted")))
    found = ranked.withColumn("rank", _rank(F.col("size"), F.col("draw"))).where(near)
    return found.groupBy("source").agg(F.collect_set(F.struct("size", "draw")).alias("last_ones"))


def _long_ones(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Per source, the long documents in the sample (at most ``1 / LONG``) and their words.

    Sorted by length, one is taken whenever the sum of inclusion odds passes a whole
    number, from a random start, so that their words follow the odds closely.
    """
    long = _of_source(rows, plan).where((F.col("size") > LONG * F.col("wanted")) & (F.col("size") <= F.col("wanted")))
    long = long.groupBy("source", "size", "draw").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"), F.first(inclusion_odds(F.col("size"))).alias("odds"))
    order = Window.partitionBy("source").orderBy("size", "draw")
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    long = long.withColumn("upto", start + F.sum("odds").over(order)).where(F.floor("upto") > F.floor(F.col("upto") - F.col("odds")))
    long = long.withColumn("total", F.sum("words").over(order)).where("total <= wanted")
    return long.groupBy("source").agg(F.collect_list("draw").alias("picked"), F.max("total").alias("long_words"))


def _last_rank(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, the rank up to which the other documents fill the gap, and their words."""
    ranked = _of_source(rows, plan).where((F.col("part") > 0) & (F.col("size") <= LONG * F.col("wanted")))
    ranked = ranked.select("source", "gap", "size", _rank(F.col("size"), F.col("draw")).alias("rank")).withColumn("step", F.floor(F.col("rank") * STEPS))
    steps = ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
    steps = steps.withColumn("through", F.sum("words").over(Window.partitionBy("source").orderBy("step")))
    full = F.col("through") <= F.col("gap")
    cut = steps.groupBy("source").agg(
        F.min(F.when(~full, F.col("step"))).alias("at"), F.coalesce(F.max(F.when(full, F.col("through"))), F.lit(0)).alias("before")
    )
    cut = written(cut, "mix-steps")
    inside = _of_source(ranked, cut).where("step = at")
    through = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    inside = inside.withColumn("through", through).where("through <= gap")
    inside = inside.groupBy("source").agg(F.max("rank").alias("reached"), F.max("through").alias("reached_words"))
    last = F.when(F.col("at").isNull(), 1.0).otherwise(F.coalesce("reached", F.col("at") / STEPS))
    return _add(cut, inside).select("source", last.alias("last"), F.coalesce("reached_words", "before").alias("words"))
