"""Sharding by jump consistent hashing, with a gapless place in each shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import unused_name

#: Steps that all but one key in 10**20 need at a million shards; more are taken if needed.
USUAL_STEPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key by jump consistent hashing.

    A key jumps from shard to shard, each jump drawn from a hash of the key and
    the shard it stands in, and stays in the last one below ``shards``. With one
    more shard, a key keeps its shard or moves to the new one. A null key has a
    shard like any other.
    """

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        after = F.least(F.floor((state["next"] + 1) / draw), F.lit(shards)).cast("long")
        moved = F.struct(state["next"].alias("at"), after.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    usual = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, USUAL_STEPS))), start, jump)
    if shards > USUAL_STEPS:
        rest = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), usual, jump)
        usual = F.when(usual["next"] < shards, rest).otherwise(usual)
    return usual["at"].cast("int")


def shard_documents(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", parts: int = 1024
) -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` (from 0 without gaps in each shard).

    The id and the number of shards alone decide the shard. A shard is numbered in
    ``parts`` parts, each sorted on its own and shifted by the rows before it, so
    no task holds a whole shard. Slots follow a hash of id and text: reruns give the same
    ones, and rows that repeat an id and text are numbered in any order. Null ids
    share a shard; columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    part, mark, before = (unused_name(docs, n) for n in ("part", "mark", "before"))
    placed = docs.withColumn("shard", jump_shard(F.col(id_col), shards)).withColumn(
        mark, F.xxhash64(id_col, text_col)
    )
    placed = placed.withColumn(part, F.pmod(mark, F.lit(parts)))
    sizes = placed.groupBy("shard", part).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", part, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(before))
    order = F.row_number().over(Window.partitionBy("shard", part).orderBy(mark))
    return placed.join(starts, ["shard", part]).select(
        *docs.columns, "shard", (F.col(before) + order - 1).alias("slot")
    )
