"""Mixing, sharding, order fingerprints and URL screening on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from pitlane.llm import queries
from pitlane.llm.mixing import mix_sources, source_targets
from pitlane.llm.order_minhash import _range_of, likeness, order_fingerprint, with_next_row
from pitlane.llm.sharding import jump_shard, shard_documents
from pitlane.llm.urls import URL_SCREENING_SQL, host_of, screen_urls
from tests.compare import assert_same, duckdb_for
from tests.conftest import odd_dir


def targets_by_rounds(sizes, weights, share, most):
    """Reshare what exceeds a limit by weight, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, left = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        part = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        if not (over := [s for s in free if part[s] > most * sizes[s]]):
            return fixed | part
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def test_targets_and_samples(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randint(1, 200)), rng.choice(["a", "b", "b", "b", "c", "d", None])) for i in range(900)]
    rows += [(None, None, "a"), (3000, "", "e"), (3001, "x", "é")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, source string, size string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = targets_by_rounds(sizes, (5, 2, 1), 1.5, 2)
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, (5, 2, 1)).collect()}
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)

    mixed = mix_sources(docs).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    assert len(mixed) == len(rows) and all(abs(taken[s] - want[s]) <= 5 for s in want if s != "é")
    key = lambda r: (str(r.doc_id), r.copies)
    assert sorted(map(key, mixed)) == sorted(map(key, mix_sources(docs.repartition(7)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_a_very_long_document_leaves_the_sample_at_its_target(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randint(1, 60)), "a") for i in range(600)]
    rows += [(5000, "v " * 9000, "a")] + [(9000 + i, "u " * 100, "b") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(6):
        mixed = mix_sources(docs, weights=(1, 1), share=0.6, seed=seed).groupBy("source")
        for r in mixed.agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
            assert abs(r.taken - r.target) <= (5 if r.source == "a" else 50), (seed, r)


def test_documents_are_taken_as_often_as_stated(spark):
    sizes = [4 + i % 37 for i in range(300)] + [200, 400, 900]
    docs = spark.createDataFrame([(i, " ".join("w" * n), "a") for i, n in enumerate(sizes)] + [(999, "v " * 20000, "b")], "doc_id long, text string, source string")
    seeds, taken = 8, Counter()
    for seed in range(seeds):
        for r in mix_sources(docs, weights=(1,), share=0.4, most_copies=0.5, seed=seed).where("source = 'a'").collect():
            taken[r.doc_id] += r.copies
    wanted = 0.5 * sum(sizes)
    part, longest = 0.5, max(sizes)
    lean = sum(n * n for n in sizes) / longest / sum(sizes)
    assert max(sizes) < wanted
    for ids in (range(0, 100), range(100, 200), range(200, 300), [i for i in range(300) if sizes[i] > 30], [i for i in range(300) if sizes[i] < 10], [300], [301], [302]):
        want = sum(part + part * (1 - part) * (lean - sizes[i] / longest) for i in ids) / len(ids)
        assert abs(sum(taken[i] for i in ids) / seeds / len(ids) - want) < (0.06 if len(ids) > 1 else 0.45), ids


def test_shards_have_no_gaps_and_grow_into_the_new_one(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(9).alias("part"))
    docs = docs.unionByName(docs.limit(50)).unionByName(docs.limit(20).withColumn("doc_id", F.lit(None).cast("long")))
    slots = {}
    for r in shard_documents(docs, 24, parts=8).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    for n in (1, 24, 200):
        moved = docs.select(jump_shard(F.col("doc_id"), n).alias("a"), jump_shard(F.col("doc_id"), n + 1).alias("b")).collect()
        assert all(0 <= r.a < n and r.b in (r.a, n) for r in moved)
        assert 0.5 < sum(r.b == n for r in moved) * (n + 1) / len(moved) < 1.7
    assert shard_documents(docs.limit(0), 24).count() == 0


def test_order_fingerprints_follow_edits(spark):
    words = [f"w{i}" for i in range(900)]
    shuffled = words[450:] + words[:450]
    backwards = [w for at in range(895, -1, -5) for w in words[at : at + 5]]
    texts = [words, words, words[:800] + ["new"] * 100, shuffled, backwards, [f"z{i}" for i in range(900)], ["one"], [], ["rep"] * 500]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None)], "id int, text string")
    rows = rows.withColumn("print", order_fingerprint(F.col("text")))
    first = F.broadcast(rows.where("id = 0").select(F.col("print").alias("other")))
    near = {r.id: r.n for r in rows.join(first, F.lit(True)).select("id", likeness(F.col("print"), F.col("other")).alias("n")).collect()}
    assert near[1] == 1 and near[2] > 0.5 and near[5] == near[7] == 0
    assert near[3] > near[4]  # two halves swapped keep more order than a reversal of short runs
    assert {r.id: len(r.print) for r in rows.collect()}[7] == 0


def test_order_fingerprints_of_texts_that_differ_by_a_word(spark):
    texts = [(n, " ".join(f"w{i}" for i in range(n + 2))) for n in (255, 256, 1023, 1024, 4095, 4096)]  # n runs of 3 words
    prints = order_fingerprint(F.col("text"))
    longer = order_fingerprint(F.concat("text", F.lit(" more")))
    rows = spark.createDataFrame(texts, "runs int, text string").select("runs", likeness(prints, longer).alias("near"))
    assert {r.runs: r.near > 0.9 for r in rows.collect()} == {n: True for n, _ in texts}


def test_order_counts_in_short_texts_too(spark):
    near = {}
    for n in (24, 60, 400):
        rows = []
        for text in range(60):
            words = [f"w{text}x{i}" for i in range(n)]
            quarters = [words[k * n // 4 : (k + 1) * n // 4] for k in range(4)]
            rows.append((" ".join(words), " ".join(sum(quarters[::-1], []))))
        found = spark.createDataFrame(rows, "a string, b string").select(likeness(order_fingerprint(F.col("a")), order_fingerprint(F.col("b"))).alias("near"))
        near[n] = found.agg(F.avg("near")).first()[0]
    assert max(near.values()) < 0.3


def test_far_off_ids_do_not_crowd_the_others(spark):
    docs = spark.range(20_000).union(spark.createDataFrame([(10**17,), (-(10**17),), (None,)], "id long"))
    sizes = docs.groupBy(_range_of(docs, F.col("id"))).count()
    assert sizes.agg(F.max("count")).first()[0] < 500


def test_next_row_in_descending_order(spark):
    rng = random.Random(6)
    ids = rng.sample(range(-(10**12), 10**12), 150) + list(range(40))
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(6)
    down = sorted(ids, reverse=True)
    want = {i: f"t{down[(k + 1) % len(down)]}" for k, i in enumerate(down)}
    assert {r.doc_id: r.next_text for r in with_next_row(docs, ["text"]).collect()} == want
    assert [r.next_text for r in with_next_row(docs.where("doc_id = 5"), ["text"]).collect()] == ["t5"]
    assert with_next_row(docs.limit(0), ["text"]).count() == 0


def test_hosts(spark):
    urls = {"http://[2001:db8::1]/a": "[2001:db8::1]", "http://me@[2001:DB8::2]:80/": "[2001:db8::2]", "https://a.example.:8/x": "a.example", "http:///x": None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.host for r in rows.select("url", host_of(F.col("url")).alias("host")).collect()} == urls


def test_urls_are_judged_by_the_lists_of_their_day(spark):
    day = lambda m, d: dt.datetime(2024, m, d)
    listings = spark.createDataFrame(
        [("ads", " Bad.example.", day(1, 10), day(3, 5)), ("ads", "bad.example", day(6, 1), None), ("Ads", "bad.example", day(6, 1), None),
         ("spy", "x.bad.example", day(2, 1), None), ("spy", "", day(1, 1), None), ("ads", "gone.example", day(2, 1), day(1, 1)),
         ("ads", "1.2.3.4", day(1, 1), None), ("ads", "3.4", day(1, 1), None), ("ads", "4", day(1, 1), None)],
        "list_name string, domain string, listed_from timestamp, listed_until timestamp",
    )
    cases = [
        ("http://bad.example/a", day(1, 9), []), ("http://bad.example/a", day(1, 10), ["ads"]),
        ("https://me@X.bad.example:80/a", day(2, 20), ["ads", "spy"]), ("http://x.bad.example.", day(3, 5), ["spy"]),
        ("http://verybad.example/", day(2, 1), []), ("http://bad.example?q", day(12, 31), ["Ads", "ads"]),
        ("http://1.2.3.4/", day(5, 1), ["ads"]), ("http://9.2.3.4/", day(5, 1), []), ("http://[::1.2.3.4]/", day(5, 1), []),
        ("http://gone.example", day(5, 1), []), (None, day(2, 1), []), ("http://bad.example", None, []), ("no url", day(2, 1), []),
    ]
    rows = spark.createDataFrame([(i, u, t, "own") for i, (u, t, _) in enumerate(cases)], "id int, url string, fetched_at timestamp, block_lists string")
    got = screen_urls(rows, listings).orderBy("id").collect()
    assert [r.block_lists for r in got] == [want for _, _, want in cases]
    assert screen_urls(rows.limit(0), listings).count() == 0 and screen_urls(rows, listings.limit(0)).count() == len(cases)


def test_screening_equals_all_captures_against_all_entries(spark):
    root = odd_dir()
    con = duckdb_for(root)
    for name in ("page_captures", "block_listings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    assert_same(queries.url_screening(spark, root), con, URL_SCREENING_SQL, "url_screening")
