"""Document fingerprints by consistent weighted sampling.

The terms of a text are its words, weighted by how often they occur.  Each of
``SAMPLES`` samplings draws, from gamma and uniform numbers that depend on the
term alone, a step size and an offset; they round the term's weight down to a
level and give the pair a rank, and the pair of lowest rank is the sample.  Two
texts share a sample with a probability equal to their generalised Jaccard
similarity: summed minima over summed maxima of the term weights.

A fingerprint holds 16 bits for each sample, in hexadecimal digits.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.llm.common import WordHashes, mixed, portions

SAMPLES = 128
TERMS_AT_ONCE = 50_000
NO_TERMS = "0" * (4 * SAMPLES)


class Sampler:
    """Signatures of weighted term sets.

    Logarithms come from tables, or one by one for counts beyond them, so that equal terms give equal bits however a
    batch is cut.
    """

    def __init__(self):
        grid = np.linspace(0, 30, 200_001)
        cumulative = 1 - (1 + grid) * np.exp(-grid)
        middle = (np.arange(65536) + 0.5) / 65536
        gamma = np.interp(middle, cumulative, grid)
        self.steps = gamma.astype(np.float32)
        self.log_gamma = np.log(gamma).astype(np.float32)
        self.log_weight = np.log(np.maximum(1, np.arange(65536))).astype(np.float32)
        self.factors = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)

    def ranks(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Logarithm of each weighted term's rank in every sampling."""
        # The terms are good hashes, so a product with an odd number deals them anew.
        bits = terms[:, None] * self.factors
        bits ^= bits >> np.uint64(32)
        halves = bits.view(np.uint16).reshape(*bits.shape, 4)
        step = self.steps[halves[..., 0]]
        offset = bits.view(np.uint32)[:, 1::2].astype(np.float32)
        offset *= np.float32(2.0**-32)
        log_rank = self.log_gamma[halves[..., 1]]
        # A term that occurs once always has level 0, save for an offset rounded up to 1.
        level = np.floor(offset)
        several = np.flatnonzero(weights > 1)
        log_weight = self.log_weight[np.minimum(weights[several], 65535)]
        beyond = np.flatnonzero(weights[several] > 65535)
        log_weight[beyond] = [math.log(w) for w in weights[several][beyond].tolist()]
        log_weight = log_weight[:, None]
        level[several] = np.floor(log_weight / step[several] + offset[several])
        level -= offset
        level += np.float32(1)
        level *= step
        log_rank -= level
        return log_rank

    def lowest(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Lowest rank of a set's terms in every sampling, a few terms at a time."""
        return np.min([self.ranks(terms[a:a + 2_000], weights[a:a + 2_000]).min(axis=0)
                       for a in range(0, len(terms), 2_000)], axis=0)

    def signatures(self, texts: list[Counter], hashes: WordHashes) -> list[str]:
        """Fingerprint of each text, given as words with their counts.

        Ranks of terms that several texts share are computed once.  A long text's
        are not kept, so memory does not grow with its length.
        """
        sets = [(hashes.of(list(t)), np.fromiter(t.values(), np.int64, len(t))) for t in texts]
        out = [NO_TERMS] * len(texts)
        short = [i for i, t in enumerate(texts) if 0 < len(t) < TERMS_AT_ONCE // 2]
        if short:
            terms, weights = (np.concatenate([sets[i][k] for i in short]) for k in (0, 1))
            key = mixed(terms) + weights.astype(np.uint64)
            _, first, same = np.unique(key, return_index=True, return_inverse=True)
            ranks = np.empty((len(first), SAMPLES), np.float32)
            for a in range(0, len(first), 2_000):
                ranks[a:a + 2_000] = self.ranks(terms[first[a:a + 2_000]], weights[first[a:a + 2_000]])
        at = 0
        for i, text in enumerate(texts):
            if not text:
                continue
            if len(text) < TERMS_AT_ONCE // 2:
                lowest = ranks[same[at:at + len(text)]].min(axis=0)
                at += len(text)
            else:
                lowest = self.lowest(*sets[i])
            sample = mixed(lowest.astype(np.float32).view(np.uint32).astype(np.uint64))
            out[i] = (sample >> np.uint64(48)).astype(">u2").tobytes().hex()
        return out


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint; equal texts have equal ones, texts without words all zeros."""

    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sampler, hashes = Sampler(), WordHashes()
        for texts in batches:
            words = (Counter((t.as_py() or b"").split()) for t in texts.cast(pa.binary()))
            yield pa.array([s for part in portions(words, len, TERMS_AT_ONCE)
                            for s in sampler.signatures(part, hashes)], pa.string())

    sketch.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(name, F.arrow_udf(sketch, "string")(F.col(text)))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples of two fingerprint columns, from 0 to 1."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = [np.array([bytes.fromhex(x) for x in side.to_pylist()], f"S{2 * SAMPLES}") for side in (left, right)]
        x, y = (np.frombuffer(r.tobytes(), np.uint16).reshape(len(r), SAMPLES) for r in rows)
        return pa.array((x == y).mean(axis=1), pa.float64())

    return compare(F.col(a), F.col(b))


def with_next_row(df: DataFrame, doc_id: str, columns: list[str], parts: int | None = None) -> DataFrame:
    """Add ``next_<column>`` from the row that follows by descending id.

    The first row follows the last.  Rows with equal ids follow each other in an
    order that the columns' values fix; rows without an id come last.

    Ids are cut into ranges, and each range is sorted by itself.  The first row
    of a range also travels to the range before, whose last row needs it.
    """
    spark = df.sparkSession
    parts = parts or 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = np.unique(np.array(keyed.agg(F.percentile_approx("_key", shares, 10 * parts)).first()[0] or [], np.int64))

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(len(cuts) - np.searchsorted(cuts, keys.to_numpy(zero_copy_only=False)), pa.int32())

    # One row for each range, so at most ``parts``.
    heads = sorted((r[0], r[1]) for r in keyed.groupBy(range_of("_key").alias("range")).agg(F.max("_key")).collect())
    before = {key: heads[i - 1][0] for i, (_, key) in enumerate(heads)}

    @F.arrow_udf("array<struct<range: int, guest: boolean>>")
    def places(ranges: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array([[{"range": r, "guest": False}] + ([{"range": before[k], "guest": True}] if k in before else [])
                         for r, k in zip(ranges.to_pylist(), keys.to_pylist())],
                        pa.list_(pa.struct([("range", pa.int32()), ("guest", pa.bool_())])))

    dealt = (keyed.select("*", F.explode(places(range_of("_key"), F.col("_key"))).alias("_place"))
             .select(*df.columns, "_key", F.col("_place.range").alias("_range"), F.col("_place.guest").alias("_guest")))
    # Spark itself looks ahead, so no texts are held by a Python process.
    in_range = Window.partitionBy("_range").orderBy("_guest", F.desc("_key"), F.xxhash64(*columns), *columns)
    return (dealt.select("*", *[F.lead(c).over(in_range).alias(f"next_{c}") for c in columns])
            .where("NOT _guest").drop("_key", "_range", "_guest"))
