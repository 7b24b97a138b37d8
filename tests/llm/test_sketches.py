"""Fingerprints against the exact generalised Jaccard similarity."""

import random
from collections import Counter

import numpy as np

from vitalframe.llm import jobs, sketches
from vitalframe.llm.common import WordHashes


def jaccard(a, b):
    keys = a.keys() | b.keys()
    return sum(min(a[k], b[k]) for k in keys) / sum(max(a[k], b[k]) for k in keys)


def test_shared_samples_estimate_generalised_jaccard():
    rng = random.Random(4)
    vocabulary = [f"w{i}".encode() for i in range(400)]
    errors = []
    for _ in range(60):
        a = Counter({w: rng.randint(1, 9) for w in rng.sample(vocabulary, 150)})
        b = Counter({w: rng.randint(1, 9) if rng.random() < 0.3 else n for w, n in a.items() if rng.random() < 0.8})
        x, y = sketches.Sampler().signatures([a, b], WordHashes())
        same = np.mean([x[i:i + 4] == y[i:i + 4] for i in range(0, len(x), 4)])
        errors.append(same - jaccard(a, b))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.06


def test_counts_beyond_the_table_still_differ():
    texts = [Counter({f"w{i}".encode(): n for i in range(20)}) for n in (70_000, 700_000)]
    x, y = sketches.Sampler().signatures(texts, WordHashes())
    assert np.mean([x[i:i + 4] == y[i:i + 4] for i in range(0, len(x), 4)]) < 0.25


def test_next_row_is_that_of_the_whole_table(spark):
    rng = random.Random(8)
    ids = rng.sample(range(-500, 5000), 700)
    df = spark.createDataFrame([(i, f"t{i}", 1) for i in ids], "doc_id long, text string, _x int").repartition(7)
    order = sorted(ids, reverse=True)
    want = dict(zip(order, [*order[1:], order[0]]))
    for parts in (1, 2, 40):
        got = sketches.with_next_row(df, "doc_id", ["text"], parts).collect()
        assert {r.doc_id: r.next_text for r in got} == {i: f"t{n}" for i, n in want.items()}
        assert len(got) == len(ids)


def test_next_row_is_found_without_passing_texts_through_python(spark):
    df = spark.range(50).selectExpr("id AS doc_id", "string(id) AS text")
    plan = sketches.with_next_row(df, "doc_id", ["text"])._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan


def test_repeated_missing_and_single_rows(spark):
    df = spark.createDataFrame([(5, "a"), (5, "a"), (None, "n"), (2, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.next_text)) for r in sketches.with_next_row(df, "doc_id", ["text"]).collect())
    assert got == [("2", "n"), ("5", "None"), ("5", "a"), ("None", "a")]
    one = sketches.with_next_row(df.where("doc_id = 2"), "doc_id", ["text"]).collect()
    assert [(r.doc_id, r.next_text) for r in one] == [(2, None)]
    assert sketches.with_next_row(df.limit(0), "doc_id", ["text"]).count() == 0


def test_edited_documents_of_a_folder(spark, tmp_path):
    texts = {1: "äb cd ef gh", 2: "x", 3: None, 9: "one two three four five six " * 30}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.fingerprint_documents(spark, str(tmp_path)).collect()}
    import hashlib
    order = sorted(texts, reverse=True)
    for i, following in zip(order, [*order[1:], order[0]]):
        own, other = texts[i] or "", texts[following] or ""
        k = len(own) // 3
        edited = own[:len(own) - k] + other[:k]
        assert got[i].n_chars == len(own)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[3].near_edited == 1 and got[2].near_edited == 1 and got[2].near_next == 0
