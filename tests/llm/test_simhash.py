import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import simhash
from tillroll.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_bit_sliced_distances(radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(12)]
    values = np.array([b ^ (1 << rng.randrange(64)) ^ (rng.getrandbits(3) << 7) for b in base for _ in range(11)], np.uint64)
    near = simhash.within_radius(values, radius)
    bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, : len(values)]
    want = [[(int(a) ^ int(b)).bit_count() <= radius for b in values] for a in values]
    assert (bits == np.array(want)).all()


def test_links_keep_groups_when_buckets_are_split(spark):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    values = {base ^ (1 << i) ^ (1 << j) for i in range(0, 64, 3) for j in range(0, 64, 5)} | {rng.getrandbits(64) for _ in range(50)}
    signed = {int(np.uint64(v).view(np.int64)): v for v in values}
    frame = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    pairs = [(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 2]
    want = plain_components(signed, pairs)
    for limit in (16, 4096):
        links = [tuple(r) for r in simhash.fingerprint_links(frame, 2, limit).collect()]
        assert plain_components(signed, links) == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = " ".join(f"w{rng.randrange(500)}" for _ in range(400))
    texts = [None, "", " \t\n", "One", "one", "one two", "ÄÖ größe über", base, base.upper(), base + " tail", base * 40,
             " ".join(f"v{rng.randrange(500)}" for _ in range(90))]
    rows = [(50 - i, t, "x") for i, t in enumerate(texts)] + [(50, None, "x"), (None, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows if i is not None}
    near = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = plain_components(prints, near)
    for r in got:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id])
        else:
            assert r.component_id == want[46]


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
