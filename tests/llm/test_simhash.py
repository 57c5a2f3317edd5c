from __future__ import annotations

import itertools
import random

import xxhash

from tripflow.llm.components import connected_components
from tripflow.llm.simhash import covering_masks, fingerprint, near_duplicates, near_links


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {n: find(n) for n in nodes}


def test_fingerprint_matches_bit_by_bit_count():
    rng = random.Random(3)
    texts = [None, "", " \t", "One", "two Words", "É é Straße zwei drei", "x " * 2000]
    texts += [" ".join(rng.choice(["The", "a", "cat", "sat", "ÜBER"]) for _ in range(rng.randrange(1, 900))) for _ in range(20)]
    for text in texts:
        assert fingerprint(text) == slow_fingerprint(text)


def test_masks_cover_every_set_of_bits_within_the_radius():
    masks = covering_masks(4)
    assert len(masks) == 31
    rng = random.Random(1)
    for _ in range(20_000):
        flipped = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(not flipped & m for m in masks)


def planted_prints(n=60):
    """Random fingerprints with chains of neighbours one to six bits apart."""
    rng = random.Random(7)
    prints = set()
    for _ in range(n):
        p = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 6)):
            prints.add(p)
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                p ^= 1 << bit
    return sorted(p - (1 << 64) if p >> 63 else p for p in prints)


def test_links_lose_no_component_with_small_or_crowded_buckets(spark):
    prints = planted_prints()
    expected = slow_components(prints, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    for paired_bucket in (200, 1):
        found = {r.node: r.root for r in connected_components(near_links(table, paired_bucket=paired_bucket)).collect()}
        assert {p: found.get(p, p) for p in prints} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(1000, i) for i in range(1001, 1300)] + [(5, 5)]
    random.Random(2).shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 1 for i in range(2, 201)}, **{i: 1000 for i in range(1001, 1300)}}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(25):
        words = [rng.choice("abcdefghij") * rng.randrange(1, 4) for _ in range(300)]
        for _ in range(rng.randrange(1, 4)):
            rows.append((1000 - len(rows), " ".join(words), "x"))
            words[rng.randrange(300)] = "edit"
    rows += [(2, None, "x"), (1, "", None), (3, "  ", "x"), (4, "w " * 100_000, "x"), (5, "w " * 100_000, "x")]
    prints = {r[0]: slow_fingerprint(r[1]) for r in rows}
    expected = slow_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got.collect()} == {
        d: (f"{prints[d]:016x}", expected[d]) for d in prints}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_null_and_repeated_ids(spark):
    long = "w " * 50
    rows = [(None, "alone here", "x"), (None, long, "x"), (7, long, "x"), (7, long, None), (7, "other words", "x"), (9, "other words", "x")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7), (7, 7), (9, 7)]


def test_links_are_found_without_a_broadcast_of_buckets(spark, capsys):
    links = near_links(spark.createDataFrame([(p,) for p in planted_prints()], "print long"))
    assert links.collect()
    capsys.readouterr()
    links.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
