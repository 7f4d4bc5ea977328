"""From raw documents to training shards, in stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.contamination import without_items
from pitlane.llm.language import in_known_language, train_language_model
from pitlane.llm.mixing import mix_sources
from pitlane.llm.sharding import shard_documents
from pitlane.llm.simhash import one_of_each_group
from pitlane.llm.tables import written

SHARDS = 24


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as texts without letters."""
    return in_known_language(docs, train_language_model(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")  # a row's own columns stay as they are
    mixed = mix_sources(rows).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's shard and its place there."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each reads what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
