"""Document fingerprints that follow edit distance: order MinHash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.runs import let, word_runs
from pitlane.llm.tables import unused_name, written

#: Entries of a fingerprint.
ENTRIES = 32


def order_fingerprint(text: Column, words: int = 3) -> Column:
    """The order MinHash fingerprint of a text (array<bigint>).

    Every run of ``words`` words is hashed with the number of its occurrence and dealt
    by that hash to one of 32 entries. The two smallest of an entry, in the order in
    which they stand in the text, give its value. Moving, replacing or reordering text
    changes entries in proportion, whatever the length of the text. A text with fewer
    words is one run; null and texts without words have an empty fingerprint. Equal
    texts have equal fingerprints.
    """
    split = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return let(word_runs(split, words, F.xxhash64), lambda runs: _entries(_numbered(runs)))


def _numbered(runs: Column) -> Column:
    """(mark, place) of each run, where the mark is a hash of the run and its occurrence."""
    jumps = F.transform(F.sequence(F.floor(F.log2(F.size(runs))), F.lit(0), F.lit(-1)), lambda k: F.pow(F.lit(2), k).cast("int"))

    def number(order: Column, jumps: Column) -> Column:
        def of(hashes: Column) -> Column:
            def mark(x: Column, i: Column) -> Column:
                # Equal runs are neighbours: the farthest equal one before is found by bisection.
                equal = lambda back: F.get(hashes, i - back) == x["run"]
                before = F.aggregate(jumps, F.lit(0), lambda n, jump: F.when(equal(n + jump), n + jump).otherwise(n))
                occurrence = F.when(equal(F.lit(1)), before).otherwise(0)
                return F.struct(F.xxhash64(x["run"], occurrence).alias("mark"), x["place"].alias("place"))

            return F.transform(order, mark)

        return let(F.transform(order, lambda x: x["run"]), of)

    placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("place")))
    return let(jumps, lambda steps: let(F.sort_array(placed), lambda order: number(order, steps)))


def _entries(marks: Column) -> Column:
    """One value for each entry that has runs: a hash of its two smallest in text order."""

    def values(dealt: Column) -> Column:
        def value(x: Column, i: Column) -> Column:
            # A run that is alone in its entry borrows the next entry's smallest, so that
            # order counts in short texts as well.
            entry, other = x["entry"], F.coalesce(F.get(dealt, i + 1), F.get(dealt, F.lit(0)))
            both = F.when(other["place"] > x["place"], F.xxhash64(entry, x["mark"], other["mark"]))
            both = both.otherwise(F.xxhash64(entry, other["mark"], x["mark"]))
            first = ~F.get(dealt, i - 1)["entry"].eqNullSafe(entry)
            return F.when(first, both)

        return F.array_compact(F.transform(dealt, value))

    def deal(x: Column) -> Column:
        entry = F.pmod(x["mark"], F.lit(ENTRIES))
        return F.struct(entry.alias("entry"), x["mark"].alias("mark"), x["place"].alias("place"))

    found = let(F.sort_array(F.transform(marks, deal)), values)
    return F.transform(found, lambda v: v.bitwiseAND(F.lit(0xFFFFFFFF)))


def likeness(a: Column, b: Column) -> Column:
    """The share of entries that two fingerprints agree in: 1 for equal ones, also empty."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda v: F.lower(F.lpad(F.hex(v), 8, "0"))), "")


def _range_of(docs: DataFrame, value: Column, borders: int = 256) -> Column:
    """A range number that never falls as ``value`` grows; the lowest for null. Between borders
    that have equally many rows between them, ranges have equal widths."""
    shares = [i / borders for i in range(borders + 1)]
    rows, found = docs.agg(F.count("*"), F.percentile_approx(value, shares, 100 * borders)).first()
    if not found:
        return F.lit(0).cast("long")
    edges = F.lit([float(v) for v in sorted(set(found))])
    ranges = max(rows**0.5 / borders, 1.0)
    value = value.cast("double")
    below = F.size(F.filter(edges, lambda edge: edge <= value))
    low, high = F.get(edges, below - 1), F.get(edges, below)
    return F.floor((below + F.coalesce((value - low) / (high - low), F.lit(0.0))) * ranges)


def with_next_row(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows in descending id order;
    the first row follows the last.

    Ids are cut into about as many ranges as a range has rows, and each range is
    ordered on its own. The borders follow the distribution of the ids, so that far-off
    ones do not crowd the others. The first row of a range is sent to the range before it
    as well, where it follows the last one. Null ids come last. Rows that repeat an id
    stand in the order of the given columns.
    """
    at, to, guest = (unused_name(docs, n) for n in ("id_range", "to_range", "guest"))
    place = _range_of(docs, F.col(id_col))
    docs = docs.withColumn(at, place)

    # One row per range, so about the square root of the number of rows.
    firsts = docs.groupBy(F.col(at).alias("at")).agg(F.max(id_col).alias("first_id"))
    before = F.lag("at").over(Window.orderBy(F.desc("at")))
    wrapped = F.coalesce(before, F.min("at").over(Window.partitionBy()))
    # Written, its size is known before the join, which then need not move the texts.
    firsts = written(firsts.select(F.col("at").alias("of"), "first_id", wrapped.alias(to)), "range-starts")
    sent = docs.join(firsts, (F.col(at) == F.col("of")) & F.col(id_col).eqNullSafe(F.col("first_id")), "left")
    sent = sent.drop("of", "first_id")
    own = F.struct(F.col(at).alias("at"), F.lit(False).alias("guest"))
    other = F.struct(F.col(to).alias("at"), F.lit(True).alias("guest"))
    sent = sent.withColumn(guest, F.explode(F.when(F.col(to).isNull(), F.array(own)).otherwise(F.array(own, other))))
    sent = sent.withColumn(at, F.col(f"{guest}.at")).withColumn(guest, F.col(f"{guest}.guest")).drop(to)
    order = Window.partitionBy(at).orderBy(guest, F.desc_nulls_last(id_col), *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return sent.withColumns(following).where(~F.col(guest)).drop(at, guest)
