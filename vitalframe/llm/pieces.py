"""Encoding with the pieces of a SentencePiece model, and decoding.

All pieces form one Aho-Corasick automaton.  It runs over a text once; at every
position the output links name all pieces that end there, longest first, and
each is tried as the last step of the best segmentation so far (Viterbi).  The
result has the highest sum of piece scores.

In models built from merges, scores only rank the merges.  There a piece that
the automaton finds is a step only if the merges would leave it whole beside the
piece before it, so just one segmentation is left: the one that merging gives.

Characters without a piece become their UTF-8 bytes.  Models that end pieces at
spaces are encoded word by word, and each word once while it is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNKNOWN_PENALTY = 10.0
WORDS_REMEMBERED = 1_000_000
PAIRS_REMEMBERED = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with id and score, the ids of the 256 single bytes, and whether scores rank merges.

    If they do, ``merges`` holds each piece that merging can give: its rank and the two
    parts it is merged from.  Single characters have rank -1.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    by_merges: bool = False
    merges: dict[str, tuple[float, str, str]] = field(default_factory=dict)

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in range(model.vocab_size())
                  if not any(test(i) for test in special)}
        ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
        if not all(map(model.is_byte, ids)):
            raise ValueError("the model has no pieces for single bytes")
        # Merges are numbered 0, -1, -2 and so on; other models have logarithms of probabilities.
        by_merges = all(score.is_integer() for _, score in pieces.values())
        return cls(pieces, ids, by_merges, merges_of(pieces) if by_merges else {})

    def texts(self) -> dict[int, bytes]:
        """What each id stands for."""
        return ({i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()}
                | {i: bytes([b]) for b, i in enumerate(self.byte_ids)})


def merges_of(pieces: dict[str, tuple[int, float]]) -> dict[str, tuple[float, str, str]]:
    """Rank and parts of each piece that merging its characters gives: best-scored neighbours first, then leftmost."""
    merges = {}
    for piece in pieces:
        parts, made = list(piece), (-1, "", "")
        while options := [(-pieces[a + b][1], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in pieces]:
            rank, i = min(options)
            made = (rank, *parts[i:i + 2])
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 1:
            merges[piece] = made
    return merges


class Encoder(dict):
    """Ids (signed 32-bit) of stretches of text, remembered up to a limit."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        super().__init__()
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        if vocabulary.by_merges:
            # Each piece knows the next shorter one that it begins with.
            steps: dict[str, tuple] = {}
            for piece in sorted(vocabulary.merges, key=len):
                shorter = next((steps[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in steps), None)
                steps[piece] = (len(piece), piece, shorter, vocabulary.pieces[piece][0])
                self.automaton.add_word(piece, steps[piece])
        else:
            for piece, (i, score) in vocabulary.pieces.items():
                self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        self.unknown = min(s for _, s in vocabulary.pieces.values()) - UNKNOWN_PENALTY
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in vocabulary.pieces)
        self.apart: dict[tuple[str, str], bool] = {}

    def stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging leaves two pieces whole beside each other.

        Follows the merges that made them back in time.  The parts that touched at any
        moment must not have had a better merge with each other than the next one that
        took place; of equal ones, the left comes first.
        """
        merges, limit = self.vocabulary.merges, inf
        while True:
            joint = merges.get(before + piece)
            if joint and joint[0] < limit:
                return False
            left, right = merges[before], merges[piece]
            if left[0] > right[0]:
                limit, before = left[0], left[2]
            elif right[0] >= 0:
                limit, piece = right[0] + 1, right[1]
            else:
                return True

    def merged(self, text: str) -> list[int]:
        """Ids of what merging leaves of a text.

        Only one segmentation has all neighbours stay apart.  The longest pieces are tried
        first, and places from which no piece leads on are not tried again.
        """
        longest: list[tuple] = [(1, "", None, -1)] * len(text)
        for end, step in self.automaton.iter(text):
            longest[end + 1 - step[0]] = step
        apart, path, closed, at, before = self.apart, [], set(), 0, ""
        step = longest[0]
        while True:
            length, piece, shorter, _ = step
            fits = at + length not in closed
            if fits and before and piece:
                fits = apart.get((before, piece))
                if fits is None:
                    if len(apart) >= PAIRS_REMEMBERED:
                        apart.clear()
                    fits = apart[before, piece] = self.stay_apart(before, piece)
            if fits:
                path.append(step)
                at, before = at + length, piece
                if at == len(text):
                    break
                step = longest[at]
            elif shorter:
                step = shorter
            else:
                closed.add(at)
                step = path.pop()
                at, before = at - step[0], path[-1][1] if path else ""
        ids, at = [], 0
        for length, _, _, i in path:
            ids += [i] if i >= 0 else [self.vocabulary.byte_ids[b] for b in text[at].encode()]
            at += length
        return ids

    def best(self, text: str) -> tuple[float, list[int]]:
        """Score and ids of the segmentation with the highest sum of scores."""
        score = [0.0] + [float("-inf")] * len(text)
        last: list[tuple[int, int]] = [(0, 0)] * (len(text) + 1)
        pieces, at = self.vocabulary.pieces, 0

        def bytes_until(end: int) -> None:
            nonlocal at
            while at < end:
                if text[at] not in pieces and score[at] + self.unknown > score[at + 1]:
                    score[at + 1], last[at + 1] = score[at] + self.unknown, (1, -1)
                at += 1

        for end, (length, value, i) in self.automaton.iter(text):
            bytes_until(end)
            start = end + 1 - length
            total = score[start] + value
            if total > score[end + 1]:
                score[end + 1], last[end + 1] = total, (length, i)
        bytes_until(len(text))
        ids, end = [], len(text)
        while end:
            length, i = last[end]
            ids += [i] if i >= 0 else [self.vocabulary.byte_ids[b] for b in reversed(text[end - 1].encode())]
            end -= length
        return score[-1], ids[::-1]

    def __missing__(self, part: str) -> bytes:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        # A literal space mark must not turn into a space: it goes as bytes.
        if part == "\0mark":
            ids = [self.vocabulary.byte_ids[b] for b in SPACE.encode()]
        else:
            ids = self.merged(part) if self.vocabulary.by_merges else self.best(part)[1]
        value = np.array(ids, "<i4").tobytes()
        if len(part) <= 64:
            self[part] = value
        return value

    def _stretch(self, text: str) -> bytes:
        text = text.replace(" ", SPACE)
        if not self.by_word:
            return self[text] if text else b""
        return b"".join(map(self.__getitem__, SEGMENT.findall(text)))

    def of(self, text: str) -> bytes:
        if not text:
            return b""
        return self["\0mark"].join(map(self._stretch, (" " + text).split(SPACE)))


def encode(docs: DataFrame, model_file: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Add the ids that the model gives a text (array of int; null and empty texts: empty).

    As the model expects, a text is taken to begin with a space.  Only the driver
    reads ``model_file``.
    """
    vocabulary = Vocabulary.load(model_file)

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            rows = [encoder.of(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *[len(r) // 4 for r in rows]])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))

    encoded.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(name, F.arrow_udf(encoded, "array<int>")(F.col(text)))


def decode(docs: DataFrame, model_file: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text of an array of ids; bytes that form no character become U+FFFD.

    Null ids and ids of control pieces stand for nothing.
    """
    texts = Vocabulary.load(model_file).texts()

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        numbers = (r.values.to_numpy(zero_copy_only=False).tolist() if r.is_valid else [] for r in rows)
        return pa.array([b"".join([texts.get(i, b"") for i in n])[1:].decode(errors="replace") for n in numbers],
                        pa.string())

    return docs.withColumn(name, decoded(F.col(ids)))
