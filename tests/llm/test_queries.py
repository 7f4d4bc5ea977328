"""Every corpus query against a plain version, over small tables made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from pitlane.llm import queries

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_documents():
    """Ids, texts, languages and sources with nulls, copies, ties and odd characters."""
    rng = random.Random(11)
    syllables = {"xx": "ka lo mi ta".split(), "yy": "ße rü noch eg".split()}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randint(1, 3)))
    rows = []
    for i in range(150):
        lang = rng.choice(["xx", "yy"])
        text = "".join(word(lang) + rng.choice([" ", " ", " ", ". ", "\n", "\n\n", "  "]) for _ in range(rng.randrange(90)))
        rows.append((i * 7 % 150, text, lang, rng.choice(["a", "b", "b", None])))
    rows += [(200 + i, rows[3][1], "xx", "a") for i in range(12)]
    rows += [(300, None, "xx", "a"), (301, "", None, None), (302, "12 34 !", "yy", "c"), (303, "Ka. LO-mi's <|endoftext|> 中文🙂", None, "b")]
    rows += [(304, "a\nb\n\nc d\ne", "xx", "b"), (305, "long " * 9000 + "x" * 3000, "xx", "b"), (306, "\n".join(["same line of words"] * 50), "xx", "b")]
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*r, "own", 7) for r in made_up_documents()], "doc_id long, text string, lang string, source string, id string, size int")
    docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "ka lo mi. Ta kalo"), (2, None), (3, " ".join(f"Item{i}" for i in range(30)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def runs(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_importance_sample(spark, tables):
    docs = [(i, *runs(text)) for i, text, *_ in made_up_documents()]
    s = Counter(b for *_, found in docs for b in found)
    t = Counter(b for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect() for b in runs(r.text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = {}
    for i, n_words, found in docs:
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    best = sorted((i for i, n_words, _ in docs if n_words >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(best[: 5 * len(best) // 100], 1):
        want[i][3] = rank
    got = queries.importance_sample(spark, tables)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == want


def test_importance_of_long_texts_and_empty_tables(spark, monkeypatch):
    from pitlane.llm import importance

    text = " ".join(f"W{i % 50}" for i in range(400)) + "\n" + "one two\nthree"
    whole = sorted(runs(text)[1])
    for block in (7, 100, 5000):  # texts are handled in blocks, whose borders must not show
        monkeypatch.setattr(importance, "BLOCK", block)
        parts = list(importance.text_runs(text))
        assert sorted(s % 10_000 for _, sums in parts for s in sums.tolist()) == whole
        assert sum(n for n, _ in parts) == runs(text)[0]
    docs = spark.createDataFrame([(1, text, "x"), (None, text, "y"), (1, text, "z")], "doc_id long, text string, rank string")
    for target in (docs.limit(0), docs):
        drawn = importance.importance_ranks(docs, target, percent=70, keep=["rank"])
        assert sorted(r.kept["rank"] for r in drawn.collect()) == ["x", "y", "z"]
        assert sorted(r["rank"] for r in drawn.where("rank is not null").collect()) == [1, 2]
    assert importance.importance_ranks(docs.limit(0), docs).count() == 0


def plain_k_means(rows, k=8):
    order = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    points = np.array([p for _, p in rows])
    centroids = np.array([p for _, p in order[:k]])
    for again in range(11):
        distances = ((points[:, None] - centroids) ** 2).sum(-1)
        cluster = distances.argmin(1)
        if again < 10:
            groups = [points[cluster == c] for c in range(len(centroids))]
            centroids = np.array([g.sum(0) // len(g) if len(g) else c for g, c in zip(groups, centroids)])
    return cluster, distances.min(1), centroids


def test_embedding_clusters(spark, tmp_path):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 64)) / 8
    vectors = [(i, (centres[i % 6] + rng.normal(size=64) / 20).tolist()) for i in range(600)]
    vectors += [(700 + i, vectors[0][1]) for i in range(200)]  # many copies of one vector
    odd = [(900, None), (901, []), (902, [0.5] * 63), (903, [0.5] * 63 + [None]), (904, [float("nan")] * 64), (905, [float("inf")] + [0.0] * 63)]
    table = spark.createDataFrame([(*r, 1) for r in vectors + odd], "vec_id long, embedding array<double>, cluster int")
    for part, k in ((table, 8), (table.where("vec_id < 5"), 5)):
        path = str(tmp_path / f"{k}")
        part.repartition(4).write.parquet(f"{path}/embeddings.parquet")
        kept = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in vectors if k == 8 or i < 5]
        cluster, distance, centroids = plain_k_means(kept)
        digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
        inertia = np.bincount(cluster, distance, 8).astype(int).tolist()
        want = {
            i: (c, d, inertia[c], sum(inertia), digest[c])
            for (i, _), c, d in zip(kept, cluster.tolist(), distance.tolist())
        }
        got = queries.embedding_clusters(spark, path).collect()
        assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in got} == want


def test_clustering_leaves_most_vectors_alone():
    from pitlane.llm.clustering import Assignment

    rng = np.random.default_rng(6)
    centroids = rng.integers(-500, 500, (1, 8, 64))
    vectors = centroids[0][np.arange(400) % 8] + rng.integers(-20, 20, (400, 64))
    state = np.full(400, -1), np.zeros(400, int), np.zeros((400, 8))
    assert len(Assignment(centroids).nearest(vectors, *state)) == 400
    moved = np.concatenate([centroids, centroids + rng.integers(-9, 9, (1, 8, 64))])
    assert len(Assignment(moved).nearest(vectors, *state)) == 0
    assert (state[0] == np.arange(400) % 8).all()


def test_no_embeddings(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_clusters(spark, str(tmp_path)).count() == 0


def test_document_token_ids(spark, tables):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {}
    for i, text, *_ in made_up_documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    got = queries.document_token_ids(spark, tables).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got} == want


def test_texts_are_encoded_once(spark, tables, capsys):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    queries.document_token_ids(spark, tables).explain("formatted")
    arguments = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Arguments: [")]
    assert sum(line.count("(text#") for line in arguments) == 1


def test_codec_functions_agree(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from pitlane.llm.byte_pairs import byte_pair_codec

    docs = spark.createDataFrame([("the são 🙂",), ("",), (None,)], "text string")
    encode, decode, round_trip = byte_pair_codec(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text, ids, back, both in docs.select("text", encode("text"), decode(encode("text")), round_trip("text")).collect():
        assert back == (text or "") and tuple(both) == (ids, back)


def test_byte_pairs_equal_the_tokenizer_on_random_words():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    from pitlane.llm.byte_pairs import BytePairs

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, codec = Tokenizer.from_str(definition), BytePairs(definition, memory=2000)
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab thenigr.,", k=rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(rng.choices(list("aeinst ßéü\n01中🙂<|") + ["<|endoftext|>"], k=rng.randrange(40))) for _ in range(3000)]
    texts += [sign * n for sign in ("a", "ab", ".", " ", "é") for n in range(70)] + ["ab" * 3000]
    got = codec.encode(texts)
    assert got == [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(map(codec.decode, got)) == texts
    assert codec.decode(got[1][:0]) == "" and "�" in codec.decode(codec.encode(["龘"])[0][:4])


def test_byte_pairs_with_two_ways_to_build_an_entry():
    from tokenizers import Tokenizer, models, pre_tokenizers

    from pitlane.llm.byte_pairs import BytePairs, byte_signs

    merges = [("b", "c"), ("a", "b"), ("ab", "c"), ("a", "bc")]
    vocabulary = {entry: i for i, entry in enumerate([*byte_signs(), "ab", "bc", "abc"])}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = ["abc", "ab abcab bc", "", "aabcc é\xa0abc"]
    got = BytePairs(tokenizer.to_str()).encode(texts)
    assert got == [np.array(tokenizer.encode(text).ids, "<u4").tobytes() for text in texts]
