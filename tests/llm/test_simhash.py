"""SimHash linking against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from vitalframe.llm import simhash
from vitalframe.llm.components import smallest_reachable

SCHEMA = "doc_id long, text string, fingerprint string, anchor int"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Union of all pairs within the distance, by doc_id."""
    root = {d: d for d, _ in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for d, p in prints:
        for e, q in prints:
            if (p ^ q).bit_count() <= max_bits:
                a, b = sorted((find(d), find(e)))
                root[b] = a
    return {d: find(d) for d, _ in prints}


def made_up_texts():
    """Invented texts: random words, edited copies, exact copies, odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.randint(1, 400))]
        rows.append(text)
        for _ in range(i % 4):
            copy = list(text)
            copy[rng.randrange(len(copy))] = "EDIT"
            rows.append(copy)
    texts = [" ".join(r) for r in rows] + ["", None, "  \n", "One", "one", "a b c", "long " * 70000]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def test_components_match_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [(d, plain_fingerprint(t)) for d, t in rows]
    assert {d: r.fingerprint & (2**64 - 1) for d, r in got.items()} == dict(prints)
    want = plain_components(prints, 4)
    assert {d: r.component_id for d, r in got.items()} == want
    assert len(set(want.values())) < len(want)


def test_random_fingerprints_and_crowded_anchors(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HOMES_PER_TASK", 20)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 5)
    prints = set()
    for c in centres:
        for _ in range(120):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            prints.add(int(c) ^ sum(1 << int(b) for b in flips))
    rows = [(i + 1, p) for i, p in enumerate(sorted(prints))]
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p, d) for d, p in rows],
                               "fingerprint long, document long")
    roots = {r.node: r.root for r in smallest_reachable(simhash.fingerprint_links(df)).collect()}
    want = plain_components(rows, 4)
    assert {d: roots.get(d, d) for d, _ in rows} == want


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "no id", "x", 1), (None, "no id", "x", 1), (3, "same", "x", 1), (3, "same", "x", 1),
         (4, "same", "x", 1), (5, "other words here", None, None)], SCHEMA)
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, None), (0, None), (3, 3), (3, 3), (4, 3), (5, 5)]
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 5]
    empty = docs.where(F.lit(False))
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_per_group(empty).count() == 0


def test_texts_that_share_an_id_are_kept_apart(spark):
    first, second, third = ("one two three four five six", "red green blue black white grey", "we went home by the last train")
    docs = spark.createDataFrame([(1, first), (2, first), (2, second), (2, third), (2, third), (3, second)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in simhash.keep_one_per_group(docs).collect())
    assert got == sorted([(1, first), (2, second), (2, third)])


def test_links_chain_to_the_smallest_node(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 8), (9, 9), (None, 3)],
                                  "a long, b long")
    got = {r.node: r.root for r in smallest_reachable(chain).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, 8: 7}
