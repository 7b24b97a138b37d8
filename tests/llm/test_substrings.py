"""Passage removal against a plain search over all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from vitalframe.llm import substrings


def plain_removal(rows, window):
    """(n_words, n_removed, kept words) of each row, by looking at every window."""
    first = {}
    for d, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, (d, i)), (d, i))
    out = []
    for d, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < (d, i):
                gone.update(range(i, i + window))
        out.append((d, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out)


def made_up_rows(seed):
    """Invented texts that share passages of many lengths, copies and loops."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(500)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 90))] for _ in range(25)]
    texts = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.4 else [rng.choice(vocabulary) for _ in range(30)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += [texts[3], texts[3], "x " * 100, "x y " * 60, "", None, " a b", "solo"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("window,portion", [(20, 6_000_000), (20, 900), (7, 2000), (2, 900)])
def test_matches_plain_removal(spark, monkeypatch, window, portion):
    monkeypatch.setattr(substrings, "PORTION_BYTES", portion)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(substrings, "PIECE_WORDS", 150)
    rows = made_up_rows(window)
    docs = spark.createDataFrame([(d, t, 5, 1, 2, "v") for d, t in rows],
                                 "doc_id long, text string, n_words int, start int, order int, variant string")
    found = substrings.remove_repeats(docs, window=window)
    assert found.columns == ["doc_id", "text", "start", "order", "variant", "n_words", "n_removed"]
    got = sorted((r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split()).decode())
                 for r in found.collect())
    assert got == plain_removal(rows, window)


def test_text_without_repeats_is_untouched_and_odd_rows_are_defined(spark):
    long = " ".join(f"n{i}" for i in range(30))
    rows = [(1, "  keep\n\nthis  "), (2, long), (2, long), (3, f"head\n{long}\n tail"), (None, long), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 99, r.text, r.n_removed) for r in substrings.remove_repeats(docs).collect()), key=str)
    assert got == sorted([(1, "  keep\n\nthis  ", 0), (2, long, 0), (2, long, 0), (3, "head\ntail", 30),
                          (99, "", 30), (99, None, 0)], key=str)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_window_hash_depends_on_all_words_and_their_order():
    words = np.arange(1, 60, dtype=np.uint64)
    for size in (2, 5, 19, 20):
        full = substrings.window_hashes(words, size)
        assert len(full) == len(words) - size + 1 == len(set(full.tolist()))
        assert full[3] == substrings.window_hashes(words[3:3 + size], size)[0]
        assert full[3] != substrings.window_hashes(words[3:3 + size][::-1].copy(), size)[0]


def test_windows_with_one_anchor_are_told_apart_by_all_bits(monkeypatch):
    monkeypatch.setattr(substrings, "window_hashes", lambda words, size: (
        words * np.uint64(0) if size == 1 else words[1:] << np.uint64(40)))

    def repeats(*texts):
        blocks = [b for i, t in enumerate(texts) for b in substrings._packed_blocks(
            iter([pa.RecordBatch.from_pylist([{"order": i, "variant": 0, "text": t}])]), 2, 1)]
        return substrings._repeats_in_bucket(pa.Table.from_batches(blocks), 2).num_rows

    assert repeats("one two", "one three") == 0 and repeats("one two", "one two") == 1
