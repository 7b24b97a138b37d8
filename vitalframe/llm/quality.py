"""Text quality from trusted good examples and unlabelled text.

A logistic model over surface features of the text is fitted by
positive-unlabelled learning: with the share ``p`` of good texts in the corpus,
the risk on bad texts is the risk on unlabelled text minus ``p`` times that on
good texts.  That difference cannot really be negative, so where it turns
negative, which is overfitting, the fit takes a step back (the non-negative
risk estimator).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
STEPS = 800
FEATURES = ("upper", "digit", "symbol", "other_punctuation", "bare_words", "distinct_words", "repeated_words",
            "commonest_word", "repeated_lines", "word_length", "long_words", "ends", "log_words")


def features(text: bytes) -> list[float]:
    """Surface features of a UTF-8 text; shares are square roots, to tell small ones apart."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text) - int(counts[9:14].sum()) - int(counts[32]))
    letters = int(counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum())
    digits = int(counts[48:58].sum())
    plain = int(counts[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]].sum())
    symbols = size - letters - digits - plain
    used = Counter(words)
    lines = text.split(b"\n")
    shares = [int(counts[65:91].sum()) / max(1, letters), digits / size, symbols / size, plain / size,
              used[b"|"] / n + used[b"-"] / n, 1 - len(used) / n, sum(map(eq, words, words[1:])) / n,
              max(used.values()) / n, 1 - len(set(lines)) / len(lines)]
    return [*np.sqrt(np.clip(shares, 0, 1)).tolist(), min(size / n, 30) / 10,
            sum(len(w) > 30 for w in words) / n, text.count(b"!") / n, np.log1p(n) / 5]


@dataclass(frozen=True)
class QualityModel:
    """Weights over the standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        # Summed row by row: a matrix product rounds equal texts differently by their place.
        z = (_expanded((x - self.mean) / self.scale) * self.weights).sum(axis=1) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _expanded(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -6, 6)
    return np.hstack([x, x * x / 3])


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS,
        rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk under the logistic loss.

    ``prior`` is the share of good texts among the unlabelled.  Without good or
    unlabelled examples every text scores ``prior``.
    """
    width = len(FEATURES)
    start = float(np.log(prior / (1 - prior)))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width), start)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    p, u = (np.hstack([_expanded((x - mean) / scale), np.ones((len(x), 1))]) for x in (good, unlabelled))
    w = np.zeros(p.shape[1])
    w[-1] = start
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        bad = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        grad = prior * (p.T @ (sp - 1)) / len(p) + bad if bad_risk >= 0 else -bad
        grad[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def _sample(rows: DataFrame, n: int) -> DataFrame:
    return rows.where("id IS NOT NULL").distinct().orderBy(F.xxhash64("id"), "id").limit(n)


def learn(docs: DataFrame, labels: DataFrame, learn_from: Column, doc_id: str = "doc_id",
          text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model on the rows of both tables for which ``learn_from`` holds.

    Good examples are the rows labelled 1, unlabelled text is a sample of all
    documents.  At most ``sample_rows`` of each are used, chosen by a hash of the
    id; their features are collected.  The prior is the labelled share of good
    texts, kept within 0.01 to 0.99 (0.5 without labels).
    """
    known = labels.where(learn_from & F.col(label).isNotNull())
    share = known.agg(F.avg((F.col(label) == 1).cast("double"))).first()[0]
    prior = min(0.99, max(0.01, 0.5 if share is None else share))
    chosen = (_sample(known.where(F.col(label) == 1).select(F.col(doc_id).alias("id")), sample_rows)
              .select("id", F.lit(True).alias("good"))
              .unionAll(_sample(docs.where(learn_from).select(F.col(doc_id).alias("id")), sample_rows)
                        .select("id", F.lit(False).alias("good"))))

    # At most 2 * sample_rows ids, so this side is always small enough to broadcast.
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "id").select("good", _features("text").alias("x")).collect())
    x = {good: np.array([r.x for r in rows if r.good == good]) for good in (True, False)}
    return fit(x[True], x[False], prior)


def _features(text: str) -> Column:
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.list_(pa.float64()))

    return measured(F.col(text))


def with_score(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a text is good.  Null texts score like empty ones."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        x = [features(t.as_py() or b"") for t in texts.cast(pa.binary())]
        return pa.array(model.scores(np.array(x).reshape(-1, len(FEATURES))), pa.float64())

    return docs.withColumn(name, scored(F.col(text)))
