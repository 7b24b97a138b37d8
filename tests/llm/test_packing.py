"""Packing: every id in exactly one place, ids as the tokenizer gives them."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitalframe.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts_of(spark, folder):
    return [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()]


def test_ids_are_those_of_the_tokenizer(spark, sf0001, odd):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as f:
        encode = packing.TokenIds(f.read())
    texts = [t or "" for t in texts_of(spark, sf0001)[:120] + texts_of(spark, odd)[:60]]
    texts += ["It's O'Neil's, a.b ... x., 12.5% É é. ΟΔΥΣΣΕΥΣ. İI ß", "<|endoftext|> <|ENDOFTEXT|>x <|startoftext|>.",
              "a b　c d \x1f \x85", "한국어 日本語。 🎉🎉", "́ ́a Å. ﬁ Ǆ", "." * 50 + ", ,."]
    # Made-up mixes of what can share a token, or change when it is lower-cased.
    rng = random.Random(1)
    parts = [*"aBéÉΣσ漢1²'…,.*_$€ -\nİßªǅ\u0301", "'s", "!!", "<|", "|>", "<|endoftext|>"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(20_000)]
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.of(text.encode()), "<u4").tolist() == want


@pytest.mark.parametrize("partitions", [1, 5])
def test_each_id_lies_in_one_piece_without_padding(spark, partitions):
    rng = random.Random(partitions)
    texts = [" ".join(rng.choice(["token", "go", "x,", "The"]) for _ in range(min(9000, int(rng.paretovariate(0.7)))))
             for _ in range(700)] + [None, "", " \n", "word " * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = packing.pack(docs.repartition(partitions), TOKENIZER, length=2048).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    sequences, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id].append(p)
    for doc_id, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        got, at = [], 0
        for p in sorted(parts[doc_id], key=lambda p: p.start):
            ids = np.frombuffer(bytes(p.ids), "<u4").tolist()
            assert (p.start, p.length, p.doc_tokens) == (at, len(ids), len(want))
            got, at = got + ids, at + len(ids)
        assert got == want
    short = 0
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= 2048 and at & (at - 1) == 0
        short += at < 2048
    assert short <= 11 * partitions


def test_document_goes_where_squared_counts_stay_smallest():
    packer = packing.Packer(64)
    rng = random.Random(1)
    for _ in range(800):
        size = rng.randint(1, 63)
        counts = packer.counts.copy()
        options = {}
        for level in [0, *np.flatnonzero(counts[1:64 - size + 1]) + 1]:
            after = counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 64
            options[level] = int((after.astype(object) ** 2).sum())
        assert options[packer.best_level(size)] == min(options.values())
        list(packer.add(packing.Piece(0, 0, b"0000" * size, size)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, TOKENIZER).count() == 0
