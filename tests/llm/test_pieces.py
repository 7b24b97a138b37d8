"""Ids against the model's own library and plain dynamic programming, and exact round trips."""

import os
import random
from dataclasses import replace
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from vitalframe.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_best(encoder, text):
    """Highest score over all segmentations of a text."""
    known = encoder.vocabulary.pieces
    score = [0.0]
    for end in range(1, len(text) + 1):
        options = [score[start] + known[text[start:end]][1] for start in range(max(0, end - 20), end)
                   if text[start:end] in known]
        if text[end - 1] not in known:
            options.append(score[end - 1] + encoder.unknown)
        score.append(max(options))
    return score[-1]


def test_segmentation_has_the_highest_score():
    encoder = pieces.Encoder(replace(pieces.Vocabulary.load(MODEL), by_merges=False))
    rng = random.Random(9)
    alphabet = "aeinorst" * 3 + "▁▁▁.,\n☃é漢𝄞"
    for _ in range(300):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60)))
        score, ids = encoder.best(text)
        assert abs(score - plain_best(encoder, text)) < 1e-6 * abs(score)
        if "▁" not in text:
            continue
        parts = np.frombuffer(b"".join(encoder[p] for p in pieces.SEGMENT.findall(text)), "<i4").tolist()
        assert parts == ids


def test_ids_equal_those_of_the_library(spark, sf001, odd):
    texts = [r.text for f in (sf001, odd) for r in spark.read.parquet(f"{f}/documents.parquet").select("text").collect()]
    rng = random.Random(4)
    texts += ["".join(rng.choice("aeinorsth" * 2 + "  .,\n☃é漢𝄞") for _ in range(rng.randint(1, 80))) for _ in range(2000)]
    texts += ["hello world", "aaaaaaaaaaaaaaaaaaaaa", "                    x", "----------======", "1234567890" * 5]
    texts = [t for t in texts if t and pieces.SPACE not in t]
    encoder = pieces.Encoder(pieces.Vocabulary.load(MODEL))
    expected = SentencePieceProcessor(model_file=MODEL).encode(texts, num_threads=1)
    for text, ids in zip(texts, expected):
        assert np.frombuffer(encoder.of(text), "<i4").tolist() == ids, text[:100]


def test_neighbours_are_judged_as_merging_leaves_them():
    vocabulary = pieces.Vocabulary.load(MODEL)
    encoder, rng = pieces.Encoder(vocabulary), random.Random(6)
    some = rng.sample(sorted(vocabulary.merges), 300) + [p for p in ("a", "aa", "in", "ing", "he", "the") if p in vocabulary.merges]
    for _ in range(5_000):
        a, b = rng.choice(some), rng.choice(some)
        parts = list(a + b)
        while options := [(-vocabulary.pieces[x + y][1], i) for i, (x, y) in enumerate(pairwise(parts)) if x + y in vocabulary.pieces]:
            i = min(options)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert encoder.stay_apart(a, b) == (parts == [a, b]), (a, b)


def test_round_trip(spark, sf0001, odd):
    texts = [r.text for f in (sf0001, odd) for r in
             spark.read.parquet(f"{f}/documents.parquet").select("text").limit(150).collect()]
    texts += ["", None, " ", "  two  ", "a▁b▁", "▁", "\t\n\r\x0b", "☃𝄞漢字 é", "x" * 50_000, "<0x41> <s> </s>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, decoded int")
    got = pieces.decode(pieces.encode(docs, MODEL), MODEL).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == [t or "" for t in texts]
    assert got[len(texts) - 10].ids == []
    assert pieces.decode(pieces.encode(docs.limit(0), MODEL), MODEL).count() == 0
