"""Spelling variants against a comparison of all pairs of made-up words."""

import random
from collections import Counter

import pytest

from vitalframe.llm import spelling


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(words, ratio=10):
    rows = {}
    for w, n in words.items():
        near = [(-words[v], v) for v in words if one_edit_apart(w, v)]
        best = min(near, default=None)
        usual = best is not None and -best[0] >= ratio * n
        rows[w] = [n, len(near), best[1] if usual else None, -best[0] if usual else None]
    for w in rows:
        root = w
        while rows[root][2]:
            root = rows[root][2]
        rows[w].append(root)
    return {(w, *r) for w, r in rows.items()}


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_matches_a_comparison_of_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    rng = random.Random(crowded)
    words = {}
    for _ in range(60):
        word = "".join(rng.choice("abÀé𝄞") for _ in range(rng.randint(7, 11)))
        words[word] = rng.choice([1, 2, 200, 5000])
        for _ in range(8):
            at, new = rng.randrange(len(word)), rng.choice("abÀé")
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + new + word[at + 1:], word[:at] + new + word[at:]])
            if len(word) >= 7:
                words[word] = rng.choice([1, 2, 20, 200])
    words |= {"aaaaaaa": 3, "aaaaaaaa": 30, "aaaaaaaaa": 300, "aaaaaaaaaa": 3000}
    found = spelling.variant_forms(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert {tuple(r) for r in found.collect()} == plain_forms(words)


def test_counts_runs_of_letters(spark):
    texts = ["Chemistry chemistry CHEMISTRY-chemistry1", "chemist ÉCLAIRS éclairs Éclairs", None, "", "x" * 30_000]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = {r.word: r.n for r in spelling.word_counts(docs, min_count=1).collect()}
    assert got == Counter({"chemistry": 4, "chemist": 1, "Éclairs": 2, "éclairs": 1, "x" * 30_000: 1})
    assert [r.word for r in spelling.word_counts(docs, min_count=3).collect()] == ["chemistry"]


def test_no_words(spark):
    words = spark.createDataFrame([], "word string, n long")
    assert spelling.variant_forms(words).count() == 0
