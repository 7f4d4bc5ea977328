"""Repeated passages against a plain scan in id order. The texts are made up."""

import random

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import functions as F

from pitlane.llm import passages
from pitlane.llm.passages import without_repeated_passages


def by_scan(rows, size):
    seen, want = {}, {}
    for key, text in sorted(rows):
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            if window in seen:
                gone[at : at + size] = [True] * size
            seen.setdefault(window, key)
        want[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return want


def texts():
    rng = random.Random(5)
    fresh = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]
    shared, rows = [fresh(30), fresh(21), fresh(20), ["same"] * 60], []
    for key in range(60):
        words = fresh(rng.randrange(0, 80))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        rows.append((key * 3, "  ".join(words)))
    return [*rows, (500, None), (501, ""), (502, rows[4][1]), (503, "\n".join(["line of words"] * 30))]


def test_equals_a_scan_in_order(spark, monkeypatch):
    monkeypatch.setattr(passages, "LEAST_BUCKETS", 16)
    rows = texts()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(5)
    got = {r.id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(docs).collect()}
    assert got == by_scan(rows, 20)


def test_texts_of_several_blocks(monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 300)
    for seed in range(20):
        rng = random.Random(seed)
        fresh = lambda n: [rng.choice("abc") + str(rng.randrange(9)) for _ in range(n)]
        shared = [fresh(30), fresh(200)]
        rows = [(key, " ".join(fresh(rng.randrange(90)) + rng.choice(shared) + fresh(rng.randrange(90)))) for key in range(8)]
        table = pa.table({"id": [k for k, _ in rows], "text_hash": [0] * len(rows), "text": [t for _, t in rows]})
        buckets = {}
        for pieces in passages._blocks(iter(table.to_batches()), 20):
            for batch in passages._pack(pieces, 20, 4, np.empty(0, np.uint64)):
                for row in batch.to_pylist():
                    buckets.setdefault(row["bucket"], []).append(row)
        gone = {key: set() for key, _ in rows}
        for parcels in buckets.values():
            for r in passages._settle(pa.Table.from_pylist(parcels, schema=passages.PARCEL), 20).to_pylist():
                gone[r["id"]].update(range(r["start"], r["stop"]))
        assert {key: len(words) for key, words in gone.items()} == {key: n for key, (_, n, _) in by_scan(rows, 20).items()}


def test_unlike_texts_that_share_an_id_or_have_none_keep_their_words(spark, monkeypatch):
    monkeypatch.setattr(passages, "LEAST_BUCKETS", 4)
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a")), (None, text("a")), (None, text("b")), (7, text("c")), (7, text("a")), (7, text("d")), (8, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.id or 0, r.kept) for r in without_repeated_passages(docs).collect())
    assert got == sorted([(1, text("a")), (0, ""), (0, text("b")), (7, text("c")), (7, ""), (7, text("d")), (8, "")])


def test_no_rows_and_rows_without_id(spark, monkeypatch):
    monkeypatch.setattr(passages, "LEAST_BUCKETS", 4)
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text), (4, text)], "doc_id long, text string")
    assert {r.id: r.n_removed for r in without_repeated_passages(docs).collect()} == {4: 0, None: 25}
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_windows_around_a_common_footer_are_spread_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(passages, "LEAST_BUCKETS", 64)
    monkeypatch.setattr(passages, "CROWD", 100)
    monkeypatch.setattr(passages, "COUNTED", 1)
    footer = " ".join(f"footer{i}" for i in range(25))
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(30)) + f" {footer}") for i in range(400)]
    rows += [(1000 + i, rows[i][1]) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(docs).collect()}
    assert got == by_scan(rows, 20)

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    crowded = passages._crowded(hashed, 20)
    assert len(crowded)

    def fullest(crowded):
        pieces = [((key, 0), 0, text.encode()) for key, text in rows]
        parcels = [p for b in passages._pack(pieces, 20, 64, crowded) for p in b.to_pylist() if p["data"]]
        return max(len(zstandard.ZstdDecompressor().decompress(p["data"]).split()) for p in parcels)

    assert fullest(crowded) < fullest(crowded[:0]) / 2
