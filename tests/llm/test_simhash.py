"""Fingerprints and near-duplicate groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from trailmark.llm.components import connected_components
from trailmark.llm.simhash import bit_sliced, group_near_duplicates, one_by_one, spanning_links


def groups_of(n: int, linked) -> list[int]:
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def plain_fingerprint(text: str | None) -> int:
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_spanning_links_connect_what_all_pairs_connect():
    rng = random.Random(5)
    for radius in (0, 1, 2, 3, 5):
        centres = [rng.getrandbits(64) for _ in range(12)]
        values = [rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5)))
                  for _ in range(300)]
        values = [v & (1 << 64) - 1 for v in values]
        groups = sorted(rng.randrange(3) for _ in values)
        near = lambda i, j: groups[i] == groups[j] and (values[i] ^ values[j]).bit_count() <= radius
        for compare in (bit_sliced, one_by_one):
            pairs = spanning_links(np.array(values, np.uint64), np.array(groups), radius, compare)
            assert all(near(i, j) for i, j in pairs)
            known = set(pairs)
            assert groups_of(300, near) == groups_of(300, lambda i, j: (j, i) in known)


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 150), (200, 150)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}, 200: 100}
    assert not connected_components(spark.createDataFrame([], "a long, b long")).collect()


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"Wörd{k}" for k in range(60)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One  TWO"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=300)
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                copy[rng.randrange(300)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts.append("x " * 70000)
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    df = spark.createDataFrame([(i, t, "own") for i, t in zip(ids, texts)], "doc_id long, text string, component_id string")
    rows = {r.doc_id: r for r in group_near_duplicates(df).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    root = groups_of(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert len(set(root)) < len(root) - 20
    for k, i in enumerate(ids):
        least = min(ids[j] for j in ids if root[j] == root[k])
        assert (rows[i].fingerprint, rows[i].component_id, rows[i].is_first) == (f"{prints[k]:016x}", least, least == i)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    df = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "z y x")], "doc_id long, text string")
    rows = group_near_duplicates(df).collect()
    assert sorted((r.component_id or -1, r.is_first) for r in rows) == [(-1, True), (4, False), (4, False), (4, True)]
    assert group_near_duplicates(df.limit(0)).collect() == []
