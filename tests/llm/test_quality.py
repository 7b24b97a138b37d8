"""Quality scores on made-up texts: accuracy on texts not learnt from, and odd rows."""

import random

from pyspark.sql import functions as F

from vitalframe.llm import quality

SCHEMA = "doc_id long, text string, score string"


def made_up_texts(n, seed):
    """Half plain sentences, half shouting and symbols; true for the first kind."""
    rng = random.Random(seed)
    words = ["river", "stone", "evening", "quiet", "letter", "walked", "under", "morning", "bridge", "seldom", "old"]
    for i in range(n):
        good = rng.random() < 0.5
        plain = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        text = " ".join(plain) + "." if good else " ".join(
            rng.choice(["BUY", "$$$", "NOW!!!", "|", "@#%", "99%", w]) for w in plain)
        yield i, text, good


def test_held_out_texts_are_told_apart(spark):
    rows = list(made_up_texts(600, 1))
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in rows], SCHEMA)
    # Labels of held-out rows are wrong on purpose: learning from them would show.
    labels = spark.createDataFrame([(i, int(good) if i % 5 else int(not good)) for i, _, good in rows],
                                   "doc_id long, quality int")
    model = quality.learn(docs, labels, F.col("doc_id") % 5 != 0)
    scores = {r.doc_id: r.score for r in quality.with_score(docs, model).collect()}
    held_out = [(scores[i], good) for i, _, good in rows if i % 5 == 0]
    assert sum((s >= 0.5) == good for s, good in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in scores.values())


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "some words", None), (3, " \n", None), (3, " \n", None),
            (4, "word " * 200_000, None), (5, "é" * 100_000, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (4, 0), (4, 0), (9, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        found = quality.with_score(docs, quality.learn(docs, known, F.lit(True)))
        assert found.columns == docs.columns
        got = found.collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert len({r.score for r in got if r.doc_id in (1, 2, 3)}) == 1
    none = docs.limit(0)
    assert quality.with_score(none, quality.learn(none, labels.limit(0), F.lit(True))).count() == 0
