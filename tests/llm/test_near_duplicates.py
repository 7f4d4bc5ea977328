"""Near-duplicate groups against a comparison of all pairs. The texts are made up."""

import random

import xxhash

from pitlane.llm.components import connected_components
from pitlane.llm.simhash import fingerprint_of, near_duplicate_groups, near_links, one_of_each_group

MASK = (1 << 64) - 1


def groups_by_all_pairs(prints, distance):
    """The smallest member reachable from each fingerprint."""
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & MASK).bit_count() <= distance and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The  quick\tbrown fox JUMPS over ÉTÉ the lazy dog " * 40
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_of(text.encode()) == want
    assert fingerprint_of(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint_of(None) == fingerprint_of(b" \n") == 0


def test_links_join_the_same_groups_as_all_pairs_also_in_crowded_blocks(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    prints = {centre} | {rng.getrandbits(63) for _ in range(60)}
    for _ in range(150):  # chains of small changes around one text
        prints.add(rng.choice([centre, *list(prints)[:40]]) ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)))
    for distance in (2, 3):
        want = groups_by_all_pairs(sorted(prints), distance)
        links = near_links(spark.createDataFrame([(p,) for p in prints], "print long"), distance)
        assert all(((r.a ^ r.b) & MASK).bit_count() <= distance for r in links.collect())
        got = {r.node: r.root for r in connected_components(links).collect()}
        assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_long_chain_a_star_and_nothing(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 101 + i) for i in range(30)]
    rows = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(rows).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(31)}}
    assert connected_components(rows.limit(0)).count() == 0


def test_groups_with_null_empty_and_repeated_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long), (3, long), (9, "a b c"), (9, "a b c"), (7, None), (8, ""), (None, long), (1, "other words here")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, component_id string, print int")
    got = sorted((r.id or 0, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 3), (1, 1), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 7, 9]
    assert one_of_each_group(docs.limit(0)).count() == 0
