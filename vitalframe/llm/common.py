"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from vitalframe.session import new_work_dir

WORDS_REMEMBERED = 400_000
LAST_ID = 2**63 - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the cluster's shared storage and read it back.

    The result survives lost executors, is computed once however often it is
    read, and carries a measured size, from which Spark decides on broadcasts.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])


class WordHashes(dict):
    """64-bit hash of each word (bytes), remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalising steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def portions(rows: Iterator, size_of, limit: int) -> Iterator[list]:
    """Lists of consecutive rows whose sizes add up to about ``limit``."""
    part, total = [], 0
    for row in rows:
        part.append(row)
        total += size_of(row)
        if total >= limit:
            yield part
            part, total = [], 0
    if part:
        yield part


def sliced(items: list, size: int) -> Iterator[list]:
    it = iter(items)
    while part := list(islice(it, size)):
        yield part
