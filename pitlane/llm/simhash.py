"""SimHash near-duplicates: fingerprints, links by shared blocks, groups."""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.tables import unused_name, written

BITS = 64
#: Blocks with more fingerprints than this are linked through common neighbours.
CROWDED = 64


def fingerprint_of(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text as an unsigned number; 0 for a text without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(islice(tokens, k, None) for k in range(size))))
    total, ones = len(tokens) - size + 1, np.zeros(BITS, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    for _ in range(0, total, 255 * 64):
        part = np.fromiter(islice(hashes, 255 * 64), np.uint64)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for start in range(0, len(bits), 255):
            ones += bits[start : start + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3, seed: int = 42) -> Column:
    """The SimHash of a text column as a long (the unsigned bits, reinterpreted)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t, words, seed) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(text)


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that join distinct fingerprints at up to ``max_distance`` bits.

    The bits fall into ``max_distance + 2`` blocks. Bits that differ touch at
    most ``max_distance`` of them, so a close pair agrees on two whole blocks:
    fingerprints are joined on every pair of blocks and the distance is then
    verified. A crowded pair of blocks, such as thousands of edited copies of one
    text, is not joined with itself: its members meet at the fingerprints half
    way between them, which yields links with the same components and a number
    of rows in proportion to the members.
    """
    keys = _block_keys(prints, max_distance)
    counts = keys.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(keys.join(counts, ["blocks", "bits"]), "blocks")
    few = shared.where(F.col("n") <= CROWDED)
    pairs = (
        few.alias("l")
        .join(few.alias("r"), ["blocks", "bits"])
        .where("l.print < r.print")
        .where(F.bit_count(F.expr("l.print ^ r.print")) <= max_distance)
        .select(F.col("l.print").alias("a"), F.col("r.print").alias("b"))
    )
    return pairs.unionByName(_links_by_midpoint(shared.where(F.col("n") > CROWDED), max_distance))


def _block_keys(prints: DataFrame, max_distance: int) -> DataFrame:
    """One row per fingerprint and pair of blocks, with the bits in these blocks."""
    edges = [BITS * k // (max_distance + 2) for k in range(max_distance + 3)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    pairs = [_signed(x | y) for x, y in combinations(masks, 2)]
    return prints.select(F.explode(F.array(*map(F.lit, pairs))).alias("blocks"), "print").select(
        "blocks", F.expr("blocks & print").alias("bits"), "print"
    )


def _links_by_midpoint(members: DataFrame, max_distance: int) -> DataFrame:
    """Star links for crowded blocks.

    Two fingerprints at up to d bits have a common neighbour at d // 2 bits from
    one and the rest from the other. At each neighbour, members that are d // 2
    bits away are within d bits of all that meet there, so the smallest of them
    can stand for the links of all.
    """
    near = max_distance // 2
    flips = [sum(1 << b for b in c) for r in range(max_distance - near + 1) for c in combinations(range(BITS), r)]
    met = members.select(
        "blocks", "bits", "print", F.explode(F.array(*(F.lit(_signed(f)) for f in flips))).alias("flip")
    ).where("flip & blocks = 0")
    met = met.select("blocks", F.expr("print ^ flip").alias("at"), "print", (F.bit_count("flip") <= near).alias("near"))
    middle = met.groupBy("blocks", "at").agg(
        F.min(F.when(F.col("near"), F.col("print"))).alias("a"), F.count("*").alias("n")
    )
    middle = middle.where("n > 1 and a is not null").select(F.col("blocks").alias("k"), F.col("at").alias("m"), "a")
    return (
        met.join(middle, (F.col("blocks") == F.col("k")) & (F.col("at") == F.col("m")))
        .where("a != print")
        .select("a", F.col("print").alias("b"))
        .distinct()
    )


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_distance: int = 2
) -> DataFrame:
    """(id, print, component_id) for every row: documents whose fingerprints are
    linked, directly or through others, share the smallest id among them.

    Equal fingerprints count once while links are searched, so any number of
    copies adds no work there. Null and empty texts have fingerprint 0 and form
    one group; repeated rows stay repeated; null ids are passed over when the
    smallest id is taken, and a group of null ids alone has a null component. An
    empty table gives an empty result; other columns are ignored.
    """
    rows = written(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("print")), "fingerprints"
    )
    prints = written(rows.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    linked = written(
        connected_components(near_links(prints.select("print"), max_distance)).join(
            prints.withColumnRenamed("print", "node"), "node"
        ),
        "linked-fingerprints",
    )
    roots = linked.groupBy("root").agg(F.min("first_id").alias("lowest"))
    lowest = linked.join(roots, "root").select(F.col("node").alias("print"), "lowest")
    named = written(
        prints.join(lowest, "print", "left").select(
            F.col("print").alias("of"), F.coalesce("lowest", "first_id").alias("component_id")
        ),
        "components",
    )
    return rows.join(named, F.col("print") == F.col("of")).select("id", "print", "component_id")


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_distance: int = 2
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest id.

    Of rows that repeat an id and text, one stays. Rows with a null id are only
    compared with each other, and only exact copies among them go.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, words, max_distance)
    kept = groups.where("id = component_id").select("id").distinct()
    rank = unused_name(docs, "copy_rank")
    copies = Window.partitionBy(id_col, F.xxhash64(text_col)).orderBy(F.lit(1))
    named = docs.join(kept, docs[id_col] == kept["id"], "left_semi")
    return (
        named.unionByName(docs.where(docs[id_col].isNull()))
        .withColumn(rank, F.row_number().over(copies))
        .where(F.col(rank) == 1)
        .drop(rank)
    )
