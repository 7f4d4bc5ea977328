"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``links``; root is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Each round is
    written to the shared folder, so the plan stays short and a lost executor
    costs one round. Links with a null end are ignored; an empty table gives an
    empty result.
    """
    edges = written(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        "links",
    )
    state = None
    while (now := _state(edges)) != state:
        state = now
        edges = written(_to_smallest(_to_smallest(edges, both_ways=True), both_ways=False), "links")
    return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself:
    the larger neighbours (``both_ways``), else the smaller ones and the node."""
    sides = edges
    if both_ways:
        sides = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = sides.groupBy("node").agg(F.min("root").alias("lowest"))
    lowest = lowest.select(F.col("node").alias("at"), F.least("node", "lowest").alias("lowest"))
    moved = sides.join(lowest, F.col("node") == F.col("at"))
    if both_ways:
        moved = moved.where("root > node").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
    else:
        moved = moved.select(F.explode(F.array("root", "node")).alias("node"), F.col("lowest").alias("root"))
    return moved.where("node != root").distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal link tables."""
    mark = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))"), F.sum(mark % 1_000_003)).first())
