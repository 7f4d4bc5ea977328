"""Licences, languages, tokens and contamination on small texts made up for the tests."""

import os
import random

import pytest
import regex
from pyspark.sql import functions as F

from pitlane.llm import queries
from pitlane.llm.contamination import contained_items, without_items
from pitlane.llm.language import in_known_language, predicted_language, train_language_model
from pitlane.llm.licenses import leading_expression, license_scan, permits, postfix
from tests.conftest import odd_dir


def test_licence_expressions():
    allowed = frozenset({"mit", "apache-2.0"})
    for expression, want in {
        "MIT": True,
        "GPL-2.0 OR MIT": True,
        "GPL-2.0 AND MIT": False,
        "GPL-2.0 OR MIT AND Apache-2.0": True,
        "(GPL-2.0 OR MIT) AND GPL-3.0": False,
        "Apache-2.0 WITH LLVM-exception": True,
    }.items():
        assert permits(postfix(expression), allowed) == want
    assert postfix("A or B and C with D") == ["a", "b", "c", "d", "with", "and", "or"]
    for broken in ("", "MIT OR", "(MIT", "MIT)", "MIT Apache-2.0", "AND MIT", "()"):
        assert postfix(broken) is None


def test_licence_scan(spark):
    texts = [
        "Under the MIT License. mit-license! summit license",
        "// SPDX-License-Identifier: GPL-2.0 OR MIT\nApache\n License",
        "GNU General Public License, CC BY CC BY",
        "", None, "é-mit license",
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = [r.s for r in rows.select("id", license_scan(F.col("text")).alias("s")).orderBy("id").collect()]
    assert [[(n.label, n.word) for n in s.notices] for s in got] == [
        [("mit", 2), ("mit", 4)], [("apache", 8)], [("gpl", 0), ("cc-by", 4), ("cc-by", 6)], [], [], [("mit", 1)],
    ]
    assert [s.n_words for s in got] == [8, 10, 8, 0, 0, 3]
    assert [(e.licenses, e.permitted) for e in got[1].expressions] == [(["gpl-2.0", "mit"], True)]


def test_licence_expression_in_joined_lines(spark):
    for text, want in {
        b"mit copyright 2020 someone": "mit",
        b"(gpl-2.0 or mit) and isc. all rights": "(gpl-2.0 or mit) and isc",
        b"apache-2.0 with llvm-exception */ int main()": "apache-2.0 with llvm-exception",
        b"mit or\nisc": "mit",
        b"mit) or isc": "mit",
        b"(mit copyright": "",
        b"mit_like": "",
        b"mit and this file is free": "mit",
        b"mit or see the license file": "mit",
        b"this file is free": "",
        b"gpl-2.0-or-later with classpath-exception-2.0 or licenseref-own": "gpl-2.0-or-later with classpath-exception-2.0 or licenseref-own",
        b"": "",
    }.items():
        assert leading_expression(text) == want
    text = "SPDX-License-Identifier: MIT Copyright 2020 // SPDX-License-Identifier: GPL-2.0 int main"
    rows = spark.createDataFrame([(text,)], "text string").select(license_scan(F.col("text")).alias("s"))
    assert [(e.licenses, e.permitted) for e in rows.first().s.expressions] == [(["mit"], True), (["gpl-2.0"], False)]


def test_the_longest_phrase_names_the_licence(spark):
    texts = ["Creative Commons Attribution-NonCommercial 4.0", "Creative Commons Attribution 4.0. Creative Commons Attribution-ShareAlike"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = rows.select("id", license_scan(F.col("text")).alias("s")).orderBy("id").collect()
    assert [[n.label for n in r.s.notices] for r in got] == [["cc-by-nc"], ["cc-by", "cc-by-sa"]]


def test_rare_languages_are_learned_from_a_large_corpus(spark):
    rows = [("xx", f"kalo mita {i}") for i in range(3000)] + [("yy", f"noch egal {i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert train_language_model(docs, max_documents=20, least_documents=5).languages == ["xx", "yy"]


def test_language_of_texts_that_training_did_not_have(spark):
    rng = random.Random(1)
    syllables = {"xx": ["ka", "lo", "mi", "ta"], "yy": ["ße", "rü", "noch", "eg"], "zz": ["çao", "ê", "lo", "ion"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n)).title()

    rows = [(lang, text(lang, 60)) for lang in syllables for _ in range(30)]
    docs = spark.createDataFrame([*rows, (None, "ka"), ("xx", None)], "lang string, text string")
    model = train_language_model(docs)
    new = [(lang, text(lang, 25)) for lang in syllables for _ in range(30)]
    fresh = spark.createDataFrame([*new, ("und", "12 34 ²"), ("und", None), ("und", "")], "lang string, text string")
    got = fresh.select("lang", predicted_language(fresh, model).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in got) >= 92 and all(0 <= r.p.score <= 1 for r in got)
    kept = in_known_language(fresh, model)
    assert kept.columns == fresh.columns and 88 <= kept.count() <= 90
    nothing = train_language_model(docs.limit(0))
    assert {r.p.lang for r in fresh.select(predicted_language(fresh, nothing).alias("p")).collect()} == {"und"}


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer(spark, tokenizer_file):
    from tokenizers import Tokenizer

    from pitlane.llm.tokens import token_count

    rng = random.Random(2)
    signs = list("ab cdé  \n\t'st'll.,!?0123ß\x1c\x85  ́中文🙂ǅⅧ²_-") + ["<|endoftext|>", " the", "'s"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(400)]
    texts += ["<|endoftext|>", "<|endoftext", "a" * 5000, " " * 300, "it's  we'll\n\n x", ""]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts] + [0]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "id int, text string")
    got = docs.select("id", token_count(docs, tokenizer_file).alias("n")).orderBy("id").collect()
    assert [r.n for r in got] == want


def test_plain_characters_are_split_as_by_the_tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    from pitlane.llm.tokens import PLAIN, TokenCounter

    tokenizer = Tokenizer.from_file(tokenizer_file)
    counter = TokenCounter(tokenizer, {})
    plain = [chr(c) for c in range(0x2100) if not 0xD800 <= c < 0xE000 and PLAIN.fullmatch(chr(c))]
    assert len(plain) > 800
    for c in plain:
        text = f"a{c}b {c}{c} 1{c}  {c}x"
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False)), hex(ord(c))


def test_items_inside_documents(spark):
    item = " ".join(f"Item{i}" for i in range(30))
    changed = item.replace("Item14 ", "other ")  # 5 of 26 shingles differ: 21 are left
    filler = " ".join(f"filler{i}" for i in range(4000))
    docs = spark.createDataFrame(
        [(1, f"{filler} {item.upper()}! {filler}"), (2, f"{filler} {changed}"), (3, filler), (4, None), (5, ""),
         (6, " ".join(item.split()[:20])), (7, "Yes, no."), (8, f"{filler} yes no"), (None, item), (1, item)],
        "doc_id long, text string",
    ).withColumn("text_key", F.lit(1)).withColumn("item_id", F.lit("x"))
    items = spark.createDataFrame([(10, item), (10, item), (11, "yes no"), (12, None), (13, "?")], "item_id long, text string")
    got = sorted((r.id or 0, r.item_id, round(r.containment, 3)) for r in contained_items(docs, items).collect())
    assert got == [(0, 10, 1.0), (1, 10, 1.0), (1, 10, 1.0), (2, 10, 0.808)]  # items of two words match nothing
    clean = without_items(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 7, 8]
    assert without_items(docs, items.limit(0)).count() == 10 and contained_items(docs.limit(0), items).count() == 0


def test_contamination_equals_all_documents_against_all_items(spark):
    root = odd_dir()
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet").collect() for name in ("documents", "benchmark"))

    def shingles(text):
        words = regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    held = {d.doc_id: shingles(d.text) for d in docs}
    want = {}
    for item in items:
        wanted = shingles(item.text)
        for doc_id, found in held.items():
            if wanted and len(wanted & found) / len(wanted) >= 0.8:
                want[doc_id, item.item_id] = len(wanted & found) / len(wanted)
    got = queries.benchmark_contamination(spark, root).collect()
    assert want and {(r.doc_id, r.item_id): r.share for r in got} == want
