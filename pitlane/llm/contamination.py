"""Benchmark decontamination: short test items found inside documents of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.runs import word_runs
from pitlane.llm.tables import unused_name, written


def words_of(text: Column) -> Column:
    """Runs of letters, combining marks and digits of a text, lower-cased."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{Nd}]+"), "")


def _sketches(items: DataFrame, size: int, least: float) -> DataFrame:
    """(item, hash): the MinHash sketch of each item, its smallest shingle hashes.

    Items are partitioned by size: those whose ``least`` share leaves out up to m
    shingles keep m + 1 hashes. A document that holds that share of an item then has
    at least one hash of its sketch.
    """
    hashes = word_runs(F.col("words"), size, F.xxhash64)
    hashes = items.select("item", F.array_sort(F.array_distinct(hashes)).alias("hashes"))
    left_out = F.floor((1 - least) * F.size("hashes") + 1e-9).cast("int")
    return hashes.select("item", F.explode(F.slice("hashes", F.lit(1), left_out + 1)).alias("hash"))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 5,
    least: float = 0.8,
) -> DataFrame:
    """(id, text_key, item_id, containment) for every document that holds at least
    ``least`` of an item's distinct shingles of ``size`` words.

    Documents are searched by containment, so their length does not matter: of a
    document's shingle hashes, those below the largest one in any sketch are looked up
    among the items' MinHash sketches. Each text found is then compared with the item
    shingle by shingle. Only texts that hold a sketch hash are moved for that: as long as
    the keys of the texts found are few enough for Spark to broadcast, all others stay
    where they are, and beyond that size they are joined by a shuffle.

    Items and documents with fewer than ``size`` words, null and empty texts match
    nothing; repeated items count once and repeated documents each have their rows.
    ``text_key`` is the SHA-256 of the text, which also names documents without an id.
    """
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item_text")).distinct()
    items = items.select("item_id", F.xxhash64("item_id", "item_text").alias("item"), words_of(F.col("item_text")).alias("words"))
    items = items.where(F.size("words") >= size)
    sketches = written(_sketches(items, size, least), "item-sketches")
    highest = sketches.agg(F.max("hash")).first()[0]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    hashes = word_runs(words_of(F.col("text")), size, F.xxhash64)
    low = F.filter(hashes, lambda h: h <= F.lit(highest))
    hashes = rows.select(F.xxhash64("text").alias("key"), F.explode_outer(low).alias("hash"))
    found = written(hashes.join(sketches, "hash").select("key", "item").distinct(), "candidates")

    def shingles(words: Column) -> Column:
        return word_runs(words, size, lambda *run: F.concat_ws(" ", *run))

    wanted = items.select("item_id", "item", F.array_distinct(shingles(F.col("words"))).alias("item_shingles"))
    wanted = found.join(wanted, "item").select("key", "item_id", "item_shingles")
    suspects = rows.withColumn("key", F.xxhash64("text")).join(found.select("key"), "key", "left_semi")
    pairs = suspects.join(wanted, "key")
    shared = F.array_intersect("item_shingles", shingles(words_of(F.col("text"))))
    share = F.size(shared) / F.size("item_shingles")
    return pairs.select("id", F.sha2("text", 256).alias("text_key"), "item_id", share.alias("containment")).where(
        F.col("containment") >= least
    )


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds none of ``items``; columns stay as they are.

    Texts decide, so copies go together and rows without an id are treated like others.
    """
    id_col = options.pop("id_col", "doc_id")
    name = unused_name(docs, "text_key")
    held = contained_items(docs, items, id_col, text_col, **options).select(F.col("text_key").alias(name)).distinct()
    return docs.join(held, F.sha2(docs[text_col], 256) == held[name], "left_anti")
