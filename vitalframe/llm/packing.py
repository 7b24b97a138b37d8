"""Packing documents into training sequences of a fixed length.

Each task packs the documents it reads, one after the other, by the sum of
squares rule: an array counts the partly filled windows at every fill level, and
a document goes where the sum of the squared counts stays smallest.  That keeps
all levels in stock, so most windows soon find a document that completes them.
Documents that do not fit in one window give up full windows first.  At the end
of a task the windows still open fill each other, and the last rest is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_REMEMBERED = 1_000_000
ROWS_AT_ONCE = 2_000
#: Marks that never share a token with a letter before them (an apostrophe may).
MARKS_BEHIND = re.compile(rb"[!-&(-/:-@\[-`{-~]+\Z")
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


class TokenIds(dict):
    """Token ids (little-endian unsigned 32-bit) of words, remembered up to a limit.

    The vocabulary ends every token at white space and ignores case, so a text
    can be encoded word by word, and each word only once.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Printable bytes stand for themselves in the vocabulary, the others for
        # the characters from 256 on.
        own = [b for r in ((33, 127), (161, 173), (174, 256)) for b in range(*r)]
        rest = [b for b in range(256) if b not in own]
        self.alphabet = {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(rest)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        special, lower = b"<|" in word, word.lower()
        if lower != word and not special:
            ids = self[lower]
        elif word.isalpha():
            # ASCII letters stand for themselves in the vocabulary.
            ids = self._bytes([t.id for t in self.tokenizer.model.tokenize(word.decode())])
        elif (marks := MARKS_BEHIND.search(word)) and not special and word[:marks.start()].decode()[-1:].lower()[-1:].isalpha():
            ids = self[word[:marks.start()]] + self[marks[0]]
        else:
            ids = self._bytes(self._encoded(word))
        if len(word) <= 64:
            self[word] = ids
        return ids

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encoded(self, word: bytes) -> list[int]:
        text = word.decode()
        if text.isalpha() and max(text) < "ɐ" and text == unicodedata.normalize("NFC", text).lower():
            return [t.id for t in self.tokenizer.model.tokenize("".join(map(self.alphabet.__getitem__, word)))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@dataclass
class Piece:
    """A stretch of one document's ids."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:4 * length], self.doc_tokens),
                Piece(self.doc_id, self.start + length, self.ids[4 * length:], self.doc_tokens))


@dataclass
class Packer:
    """Open windows by fill level; ``add`` and ``close`` yield finished sequences."""

    length: int
    counts: np.ndarray = field(init=False)
    windows: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self):
        self.counts = np.zeros(self.length + 1, np.int64)

    def best_level(self, size: int) -> int:
        """Fill level of the window to put ``size`` ids in (0: a new window)."""
        levels = np.flatnonzero(self.counts[1:self.length - size + 1]) + 1
        if not len(levels):
            return 0
        change = 2 * (self.counts[levels + size] - self.counts[levels]) + 2
        change[levels + size == self.length] -= 1
        best = len(levels) - 1 - int(change[::-1].argmin())
        return int(levels[best]) if change[best] <= 2 * self.counts[size] + 1 else 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.length:
            full, piece = piece.cut(self.length)
            yield [full]
        size = len(piece)
        if not size:
            return
        level = self.best_level(size)
        window = [piece]
        if level:
            self.counts[level] -= 1
            window = self.windows[level].pop() + window
        if level + size == self.length:
            yield window
        else:
            self.counts[level + size] += 1
            self.windows.setdefault(level + size, []).append(window)

    def close(self) -> Iterator[list[Piece]]:
        left = [w for level in sorted(self.windows) for w in self.windows[level]]
        loose: list[Piece] = []
        while left:
            window = left.pop()
            gap = self.length - sum(map(len, window))
            while gap and (loose or left):
                if not loose:
                    loose = left.pop(0)
                piece = loose.pop()
                if len(piece) > gap:
                    piece, rest = piece.cut(gap)
                    loose.append(rest)
                window.append(piece)
                gap -= len(piece)
            if gap or not left:
                loose = (window if gap else []) + loose
                if not gap:
                    yield window
                break
            yield window
        rest = sum(map(len, loose))
        while rest:
            size = min(self.length, 1 << rest.bit_length() - 1)
            rest -= size
            window = []
            while size:
                piece = loose.pop(0)
                if len(piece) > size:
                    piece, over = piece.cut(size)
                    loose.insert(0, over)
                window.append(piece)
                size -= len(piece)
            yield window
        self.windows.clear()
        self.counts[:] = 0


def _packed(batches: Iterator[pa.RecordBatch], tokenizer_json: str, length: int,
            end_id: int) -> Iterator[pa.RecordBatch]:
    encode, packer = TokenIds(tokenizer_json), Packer(length)
    end = np.array([end_id], "<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 40

    def finished():
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                ids = encode.of(text.as_py() or b"") + end
                yield from packer.add(Piece(doc_id, 0, ids, len(ids) // 4))
        yield from packer.close()

    rows: list[tuple] = []
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def as_batch():
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for window in finished():
        offset = 0
        for piece in window:
            rows.append((piece.doc_id, piece.start, len(piece), piece.ids, piece.doc_tokens, sequence, offset))
            offset += len(piece)
        sequence += 1
        if len(rows) >= ROWS_AT_ONCE:
            yield as_batch()
            rows.clear()
    if rows:
        yield as_batch()


def pack(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
         length: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode and pack all rows of ``docs``; one row for each piece of a document.

    A document is the ids of its text, then ``end_id``; null and blank texts are
    ``end_id`` alone.  Repeated rows and rows without an id are packed like any
    other.  ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers, ``start`` the document's ids before it, ``doc_tokens`` the
    document's length, ``sequence_id`` and ``offset`` the place.  Every sequence
    has ``length`` ids, but for at most a few per task whose lengths are smaller
    powers of two.

    ``tokenizer_file`` is a file of the ``tokenizers`` library whose vocabulary
    ignores case and drops white space; only the driver reads it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(lambda b: _packed(b, tokenizer_json, length, end_id), PIECE_SCHEMA))
