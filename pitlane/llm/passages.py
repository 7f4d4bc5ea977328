"""Removal of repeated passages: word windows that occur earlier in the corpus.

A window is compared only with windows that have the same minimiser, the smallest
hash among the short word runs inside it. Neighbouring windows mostly share it, so
they travel together as one packed string to the bucket of that minimiser. Where very
many windows have one minimiser, as at the edges of a common footer, each travels alone
to the bucket of its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a worker handles at once, and that a bucket is sized for.
BLOCK = 8 << 20
#: Words in the runs that minimisers are chosen from.
RUN = 4
LEAST_BUCKETS = 1024
#: Windows with one minimiser from which on they are dealt by their own hash.
CROWD = 1 << 19
#: One in so many documents is read to find such minimisers.
COUNTED = 32
#: Base of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
STRIDE = 1 << 20
#: Documents without an id are numbered from here on.
NO_ID = 1 << 62

COUNT = pa.schema([("least", pa.int64()), ("n", pa.int64())])
#: A document (id and hash of its text), words before a piece of it, and that piece.
Piece = tuple[tuple[int, int], int, bytes]
PARCEL = pa.schema([("bucket", pa.int64()), ("ids", pa.binary()), ("hashes", pa.binary()), ("starts", pa.binary()), ("data", pa.binary())])
RANGE = "id long, text_hash long, start long, stop long"


@cache
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Words:
    """The words of pieces of text, and hashes of any run of them.

    ``pieces`` hold words with one space between; ``piece`` gives the piece of each
    word, ``starts`` and ``ends`` its bytes in ``text``.
    """

    def __init__(self, pieces: list[bytes]):
        self.text = b"\n".join(pieces) + b"\n"
        raw = np.frombuffer(self.text, np.uint8)
        self.ends = np.flatnonzero((raw == 32) | (raw == 10))
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        last = raw[self.ends] == 10
        self.piece = np.cumsum(last) - last
        self.first = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])  # word of each piece
        self._hash(raw)

    def _hash(self, raw: np.ndarray) -> None:
        """Sums of bytes times powers up to each start and end, and inverse powers."""
        up, down = _powers(BASE, STRIDE), _powers(pow(BASE, -1, 1 << 64), STRIDE)
        self.to_start, self.to_end, self.shift = (np.empty(len(self.ends), np.uint64) for _ in range(3))
        total, factor, inverse = np.uint64(0), 1, 1
        for at in range(0, len(raw), STRIDE):
            part = raw[at : at + STRIDE]
            sums = np.cumsum((part + np.uint64(1)) * up[: len(part)], dtype=np.uint64) * np.uint64(factor)
            sums = np.concatenate([[np.uint64(0)], sums]) + total
            for places, into in ((self.starts, self.to_start), (self.ends, self.to_end)):
                lo, hi = np.searchsorted(places, [at, at + len(part)])
                into[lo:hi] = sums[places[lo:hi] - at]
                if places is self.starts:
                    self.shift[lo:hi] = down[places[lo:hi] - at] * np.uint64(inverse)
            total = sums[-1]
            factor = factor * pow(BASE, STRIDE, 1 << 64) % (1 << 64)
            inverse = inverse * pow(BASE, -STRIDE, 1 << 64) % (1 << 64)

    def runs(self, words: int) -> np.ndarray:
        """A hash of the ``words`` words from each word on, also across pieces."""
        n = max(len(self.ends) - words + 1, 0)
        return (self.to_end[words - 1 :][:n] - self.to_start[:n]) * self.shift[:n]

    def windows(self, size: int) -> np.ndarray:
        """First words of the windows that lie in one piece."""
        n = max(len(self.ends) - size + 1, 0)
        return np.flatnonzero(self.piece[:n] == self.piece[size - 1 :][:n])

    def slice(self, first: int, last: int) -> bytes:
        return self.text[self.starts[first] : self.ends[last]]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _minimisers(words: Words, size: int) -> np.ndarray:
    """For each word, the smallest run hash in the window that starts there."""
    least, span, width = _mixed(words.runs(RUN)), 1, size - RUN + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _repeats(words: Words, at: np.ndarray, size: int, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which windows (by first word) also start earlier, by id and then by place."""
    hashes = words.runs(size)[at]
    order = np.lexsort((places, ids, hashes))
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[: len(order)]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeated = np.zeros(len(at), bool)
    later = (ids[order] != ids[head]) | (places[order] != places[head])
    odd: set[int] = set()
    known = (-1, b"")
    for k, h in zip(order[later].tolist(), head[later].tolist()):
        if known[0] != h:
            known = (h, words.slice(at[h], at[h] + size - 1))
        if words.text.startswith(known[1] + b" ", words.starts[at[k]]) or known[1] == words.slice(at[k], at[k] + size - 1):
            repeated[k] = True
        else:
            odd.add(int(hashes[k]))
    for value in odd:  # different windows with one hash: compare the words themselves
        earliest: dict[bytes, tuple[int, int]] = {}
        for k in order[hashes[order] == value].tolist():
            window, place = words.slice(at[k], at[k] + size - 1), (int(ids[k]), int(places[k]))
            repeated[k] = earliest.setdefault(window, place) != place
    return repeated


def _ranges(ids: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join windows that follow or overlap each other to ranges of words."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + size)])[: len(ids)])
    last = np.concatenate([new[1:], [len(ids)]])[: len(new)] - 1
    return ids[new], places[new], places[last] + size


def _numbered(documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows (id, text hash) in order, and the place of each row among them."""
    distinct, places = np.unique(documents, axis=0, return_inverse=True)
    return distinct, places.reshape(-1)


def _bytes(documents: np.ndarray) -> tuple[bytes, bytes]:
    """Ids and text hashes, packed for the way."""
    return documents[:, 0].tobytes(), documents[:, 1].astype(np.uint32).tobytes()


def _cut(text: bytes, size: int) -> Iterator[tuple[int, bytes]]:
    """A text as pieces of bounded length that share all but one word of a window,
    each with the number of words before it."""
    start = word = 0
    while len(text) - start > BLOCK and (end := text.find(b" ", start + BLOCK)) > 0:
        yield word, text[start:end]
        back = end
        for _ in range(size - 1):
            back = text.rfind(b" ", 0, back)
        word += text.count(b" ", start, back + 1)
        start = back + 1
    yield word, text[start:]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[Piece]]:
    """Pieces of rows (id, text hash, text), about ``BLOCK`` bytes at a time."""
    pieces: list[Piece] = []
    held = 0
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        for key, text in zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), texts):
            for before, piece in _cut(b" ".join((text.as_py() or b"").split()), size):
                if piece.count(b" ") < size - 1:
                    continue
                pieces.append((key, before, piece))
                held += len(piece)
                if held >= BLOCK:
                    yield pieces
                    pieces, held = [], 0
    if pieces:
        yield pieces


def _crowded(rows: DataFrame, size: int) -> np.ndarray:
    """The minimisers of about ``CROWD`` or more different windows, in order.

    They are estimated from a part of the documents. That decides only where windows
    meet: equal ones have the same minimiser and so meet in any case.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _blocks(batches, size):
            words = Words([p[2] for p in pieces])
            at = words.windows(size)
            first = np.unique(words.runs(size)[at], return_index=True)[1]
            least, n = np.unique(_minimisers(words, size)[at[first]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), pa.array(n)], schema=COUNT)

    part = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(COUNTED)) == 0)
    counts = part.mapInArrow(count, "least long, n long").groupBy("least").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= CROWD // COUNTED).select("least").collect()
    return np.sort(np.array([r["least"] for r in found], np.int64).view(np.uint64))


def _pack(
    pieces: list[Piece], size: int, buckets: int, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Parcels for the windows of some pieces.

    Windows that repeat among these pieces are settled here: only the first of them
    travels, so a passage that many documents share reaches its bucket once for each
    block of text. Their ranges go along as parcels without text.
    """
    pieces.sort(key=lambda p: p[:2])
    words = Words([p[2] for p in pieces])
    at = words.windows(size)
    if not len(at):
        return
    owners, own = _numbered(np.array([p[0] for p in pieces]))
    ids = own[words.piece[at]]
    places = at - words.first[words.piece[at]] + np.array([p[1] for p in pieces])[words.piece[at]]
    repeated = _repeats(words, at, size, ids, places)
    rows: list[tuple] = []
    if repeated.any():
        of, start, stop = _ranges(ids[repeated], places[repeated], size)
        rows.append((int(owners[of[0], 0]) % buckets, *_bytes(owners[of]), np.stack([start, stop]).astype(np.int32).tobytes(), None))
    least = _minimisers(words, size)[at[~repeated]]
    at, ids, places = at[~repeated], ids[~repeated], places[~repeated]
    alone = np.isin(least, crowded)
    least = np.where(alone, words.runs(size)[at], least)
    new = (np.diff(at) != 1) | (np.diff(least) != 0) | (np.diff(words.piece[at]) != 0) | alone[1:]
    first = np.flatnonzero(np.concatenate([[True], new]))[: len(at)]
    last = np.concatenate([first[1:], [len(at)]])[: len(first)] - 1
    bucket = (_mixed(least[first]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    begins, ends = words.starts[at[first]].tolist(), words.ends[at[last] + size - 1].tolist()
    packer, text = zstandard.ZstdCompressor(level=1), words.text
    edges = np.flatnonzero(np.concatenate([[True], np.diff(bucket[order]) != 0, [True]]))
    for lo, hi in zip(edges[:-1], edges[1:]) if len(order) else ():
        part = order[lo:hi]
        data = packer.compress(b"\n".join([text[begins[k] : ends[k]] for k in part.tolist()]))
        rows.append((int(bucket[part[0]]), *_bytes(owners[ids[first[part]]]), places[first[part]].astype(np.int32).tobytes(), data))
    for k in range(0, len(rows), 4096):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[k : k + 4096]), PARCEL)], schema=PARCEL)


def _settle(parcels: pa.Table, size: int) -> pa.Table:
    """The ranges of words in one bucket that repeat an earlier window."""
    unpack = zstandard.ZstdDecompressor().decompress
    pieces: list[bytes] = []
    documents, places, done = [np.empty((0, 2), np.int64)], [np.empty(0, np.int64)], [np.empty((0, 4), np.int64)]
    for row in parcels.select(["ids", "hashes", "starts", "data"]).to_pylist():
        of = np.column_stack([np.frombuffer(row["ids"], np.int64), np.frombuffer(row["hashes"], np.uint32).astype(np.int64)])
        start = np.frombuffer(row["starts"], np.int32).astype(np.int64)
        if row["data"] is None:
            done.append(np.hstack([of, start.reshape(2, -1).T]))
            continue
        pieces += unpack(row["data"]).split(b"\n")
        documents.append(of)
        places.append(start)
    if pieces:
        words = Words(pieces)
        at = words.windows(size)
        piece = words.piece[at]
        owners, own = _numbered(np.concatenate(documents))
        ids, place = own[piece], np.concatenate(places)[piece] + at - words.first[piece]
        repeated = _repeats(words, at, size, ids, place)
        ids, start, stop = _ranges(ids[repeated], place[repeated], size)
        done.append(np.column_stack([owners[ids], start, stop]))
    found = np.concatenate(done).T
    return pa.table({name: pa.array(np.ascontiguousarray(c)) for name, c in zip(("id", "text_hash", "start", "stop"), found)})


def _document(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Tells documents apart by id and 32 bits of a text hash; the hash also stands in
    for an id that is null, above all usual ids."""
    hashed = F.xxhash64(text_col)
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID) + F.shiftrightunsigned(hashed, 2))
    return key, F.pmod(hashed, F.lit(1 << 32))


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20) -> DataFrame:
    """(id, text_hash, start, stop): ranges of words, from 0, covered by windows of
    ``size`` words that also start earlier in the corpus (smaller id, or same document
    and earlier place).

    Ranges of a document may overlap. Rows without an id come last. Different texts
    with the same id, or none, are documents of their own, in the order of a hash; rows
    that repeat both id and text count as one document, so none of them loses words to
    another.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, 3 * total // BLOCK)

    key, text_hash = _document(id_col, text_col)
    rows = docs.select(key.alias("id"), text_hash.alias("text_hash"), F.col(text_col).alias("text"))
    # A word takes two bytes at least, so a small corpus has no crowd.
    crowded = _crowded(rows, size) if total >= 2 * CROWD else np.empty(0, np.uint64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _blocks(batches, size):
            yield from _pack(pieces, size, buckets, crowded)

    parcels = rows.mapInArrow(pack, "bucket long, ids binary, hashes binary, starts binary, data binary")
    return parcels.groupBy("bucket").applyInArrow(
        lambda table: _settle(table, size), RANGE
    )


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20
) -> DataFrame:
    """(id, n_words, n_removed, kept): each text without the words that are covered by
    a window of ``size`` words which also starts earlier in the corpus.

    Words are separated by ASCII white space and compared unchanged; ``kept`` joins
    the rest with single spaces. Windows are judged on the input, so removing one
    never saves or condemns another. Null and empty texts have no words; an empty
    table gives an empty result; other columns are ignored.
    """
    ranges = repeated_ranges(docs, id_col, text_col, size)
    ranges = ranges.groupBy(F.col("id").alias("of"), F.col("text_hash").alias("of_hash")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")
    )

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def keep(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for text, lo, hi in zip(texts.cast(pa.large_binary()).to_pylist(), starts.to_pylist(), stops.to_pylist()):
            words = (text or b"").split()
            counts.append(len(words))
            rest, at = [], 0
            for start, stop in sorted(zip(lo or (), hi or ())):
                rest += words[at:start]
                at = max(at, stop)
            rest += words[at:]
            removed.append(len(words) - len(rest))
            kept.append(b" ".join(rest).decode())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["n_words", "n_removed", "kept"],
        )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key, text_hash = _document("id", "text")
    joined = rows.join(ranges, (key == F.col("of")) & (text_hash == F.col("of_hash")), "left")
    return joined.select("id", keep("text", "starts", "stops").alias("found")).select("id", "found.*")
