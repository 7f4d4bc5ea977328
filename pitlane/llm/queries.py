"""One ``(spark, data_dir) -> DataFrame`` function per corpus query."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.byte_pairs import byte_pair_codec
from pitlane.llm.clustering import k_means
from pitlane.llm.contamination import contained_items
from pitlane.llm.importance import importance_ranks
from pitlane.llm.language import predicted_language, train_language_model
from pitlane.llm.licenses import NOTICES, license_scan
from pitlane.llm.mixing import mix_sources
from pitlane.llm.order_minhash import as_text, likeness, order_fingerprint, with_next_row
from pitlane.llm.passages import without_repeated_passages
from pitlane.llm.sharding import jump_shard, shard_documents
from pitlane.llm.simhash import near_duplicate_groups
from pitlane.llm.tokens import token_count
from pitlane.llm.urls import screen_urls

SHARDS = 24
TOKEN_LIMIT = 512


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return near_duplicate_groups(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of each document: how many, where, and the labels they give.

    ``score`` rises with the evidence: each notice halves the doubt, each tagged
    expression leaves a quarter of it.
    """
    rows = documents(spark, data_dir).select("doc_id", license_scan(F.col("text")).alias("scan"))
    known = F.filter("scan.notices", lambda n: n["phrase"].isin(list(NOTICES)))
    starts = F.transform("base", lambda n: n["word"])
    labels = lambda notices: F.transform(notices, lambda n: n["label"])
    tagged = F.flatten(F.transform("scan.expressions", lambda e: e["licenses"]))
    doubt = F.size("scan.notices") + 2 * F.size("scan.expressions")
    return rows.withColumn("base", known).select(
        "doc_id",
        "scan.n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(labels("base")).alias("base_labels"),
        _joined(F.concat(labels("scan.notices"), tagged)).alias("labels"),
        (1 - F.pow(F.lit(0.5), doubt)).alias("score"),
        F.exists("scan.expressions", lambda e: e["permitted"]).alias("permitted_by_tag"),
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mix_sources(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard, place in it, and shard after one more is added."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_documents(rows, SHARDS, text_col="text_crc32").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), predicted_language(docs, model).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit.

    ``tokenizer_dir`` holds the tokenizer files; by default TOKENIZER_DIR names it.
    """
    docs = documents(spark, data_dir)
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs, file).alias("n_tokens"),
    )
    return rows.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the rest."""
    return without_repeated_passages(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they hold."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contained_items(documents(spark, data_dir), items).select(
        F.col("id").alias("doc_id"), "item_id", F.col("containment").alias("share")
    )


def url_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each captured page with the block lists that held its host when it was fetched."""
    captures, listings = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("page_captures", "block_listings"))
    return screen_urls(captures, listings).select("capture_id", "host", "block_lists")


def order_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash fingerprints of each document and of the same text with its last
    third replaced by the start of the next document, and how alike they are."""
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_row(docs.withColumn("print", order_fingerprint(F.col("text"))), ["text", "print"])
    length = F.char_length("text")
    third = F.floor(length / 3).cast("int")
    rows = rows.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.concat(F.left("text", length - third), F.left("next_text", third)).alias("edited"),
        "print",
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
    return rows.withColumn("edited_print", order_fingerprint(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        "near_next",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the twentieth drawn by it."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return importance_ranks(documents(spark, data_dir), target).withColumnRenamed("id", "doc_id")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it is from the centroid, and how far all are."""
    found, centroids = k_means(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    inertia = [0] * len(centroids)
    for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect():
        inertia[r["cluster"]] = r["n"]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        of_cluster(inertia, "long").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to.

    ``tokenizer_dir`` holds the tokenizer files; by default TOKENIZER_DIR names it.
    """
    docs = documents(spark, data_dir)
    _, _, round_trip = byte_pair_codec(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = docs.select("doc_id", round_trip("text").alias("found"))
    return rows.select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"),
    )
