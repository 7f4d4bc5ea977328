"""Importance resampling: draw documents whose words are distributed like a target's.

Every run of one to three words falls into a bucket. The gain of a bucket says how much
more frequent it is in the target than in the documents, and the weight of a document is
the sum of the gains of its runs. The highest sums of weight and Gumbel noise are a draw
without replacement, with odds that follow the weights.

Lines that many texts share are counted once: a text is cut at its newlines, the runs
inside each distinct line are multiplied by how often the line occurs, and the few runs
that reach over a newline are added text by text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.ranges import equal_ranges
from pitlane.llm.tables import written

BUCKETS = 10_000
#: Bytes of a text that are handled at once.
BLOCK = 4 << 20
#: Lower case for A-Z; bytes other than letters, digits and those from 0x80 on become
#: spaces, which keeps the characters beyond ASCII whole.
WORDS_ONLY = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)
FOUND = "n_words long, n_features long, weight long"


def run_sums(words: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """The checksums of all runs of one, two and three words, joined by a space.

    A checksum goes on where that of the shorter run stopped.
    """
    spaced = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    return one, two, list(map(crc32, spaced[2:], two))


def text_runs(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the checksums of all runs, for one block after another."""
    raw = text.encode().translate(WORDS_ONLY)
    at, before = 0, []
    while at < len(raw):
        stop = raw.find(b" ", at + BLOCK)
        stop = len(raw) if stop < 0 else stop
        words = before + raw[at:stop].split()
        one, two, three = run_sums(words)
        old = len(before)  # words that are here only for runs that began in the last block
        yield len(words) - old, np.array(one[old:] + two[max(old - 1, 0) :] + three, np.int64)
        at, before = stop, words[-2:]


def runs_across_lines(text: str) -> list[int]:
    """The checksums of the runs that reach over a newline."""
    words: list[bytes] = []
    line_of: list[int] = []
    for number, line in enumerate(text.encode().split(b"\n")):
        # Only the first two and the last two words of a line can be part of such a run.
        edge = line.translate(WORDS_ONLY).split(None, 2)
        edge[2:] = edge[2].rsplit(None, 2)[-2:] if len(edge) > 2 else []
        words += edge
        line_of += [number] * len(edge)
    _, two, three = run_sums(words)
    found = [s for s, a, b in zip(two, line_of, line_of[1:]) if a != b]
    return found + [s for s, a, b in zip(three, line_of, line_of[2:]) if a != b]


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Null texts have none."""

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for line, times in zip(batch.column(0), batch.column(1).to_pylist()):
                for _, sums in text_runs(line.as_py()):
                    np.add.at(total, sums % buckets, times)
        yield _as_rows(total)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            sums = [s for text in batch.column(0) for s in runs_across_lines(text.as_py())]
            total += np.bincount(np.array(sums, np.int64) % buckets, minlength=buckets)
        yield _as_rows(total)

    texts = texts.select(F.col(text_col).alias("text")).where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").count()
    counts = lines.mapInArrow(inside, "bucket int, n long")
    counts = counts.union(texts.where(F.contains("text", F.lit("\n"))).mapInArrow(across, "bucket int, n long"))
    total = np.zeros(buckets, np.int64)
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r["bucket"]] = r["n"]
    return total


def _as_rows(total: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target by its share in
    the documents. Every bucket counts once more than found, so that none is empty."""
    s, t = float(docs.sum() + len(docs)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((b + 1) * s / ((a + 1) * t))) for a, b in zip(docs.tolist(), target.tolist())])


def weighed(text: Column, gains: np.ndarray) -> Column:
    """Words, runs and weight of a text; nothing and 0 for null."""

    @F.arrow_udf(FOUND)
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(rows, texts):
            for n_words, sums in text_runs(text.as_py() or ""):
                row += n_words, len(sums), gains[sums % len(gains)].sum()
        return pa.StructArray.from_arrays(list(map(pa.array, rows.T)), ["n_words", "n_features", "weight"])

    return weigh(text)


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Scores all documents and draws ``percent`` of those with ``least_words`` words.

    Returns ``id``, ``n_features``, ``weight``, ``score``, ``rank`` (from 1 on in the
    order of the draw, null if not drawn) and ``kept``, a struct of the columns in
    ``keep``, such as the text.

    Null and empty texts have weight 0 and are not drawn. Equal scores are drawn by the
    smaller id, null ids first; a repeated row is drawn on its own. The noise depends on
    the id and ``seed`` only. Nothing is drawn from an empty table; an empty target
    gives frequent runs a low weight.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    hashed = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 2**32)))
    kept = F.struct(*keep) if keep else F.lit(None)
    found = docs.select(F.col(id_col).alias("id"), kept.alias("kept"), noise.alias("noise"), weighed(F.col(text_col), gains).alias("found"))
    found = found.select("id", "found.*", (F.col("found.weight") + F.col("noise")).alias("score"), *(["kept"] if keep else []))
    found = written(found, "importance-scores")
    return _ranked(found, found["n_words"] >= least_words, percent).drop("n_words")


def _ranked(found: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Rank the best ``percent`` of the eligible rows, one range of scores at a time."""
    rows = found.where(eligible)
    rows = rows.withColumn("range", equal_ranges(rows, F.col("score")))
    sizes = {r["range"]: r["count"] for r in rows.groupBy("range").count().collect()}
    above = [sum(n for other, n in sizes.items() if other > r) for r in range(max(sizes, default=0) + 1)]
    order = Window.partitionBy("range").orderBy(F.desc("score"), "id", "n_features")
    rank = F.row_number().over(order) + F.get(F.lit(above), F.col("range"))
    rank = F.when(rank <= sum(sizes.values()) * percent // 100, rank).cast("long")
    rest = found.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return rows.withColumn("rank", rank).drop("range").unionByName(rest)
