"""Interval joins by time binning.

No key links a heart-rate sample to the workout it falls in, and a join on the
person alone compares every sample with every workout of that person (and puts
a heavy user's rows in one task).  Instead, time is cut into bins, and rows join
on ``(person, level, bin)`` with the exact range test as a residual.

Bins of a level are four times as wide as those of the level below.  Each
interval lies at the lowest level whose bins are no shorter than itself, so it
touches two bins at most, whether it is a short walk or a glitch that "ends"
years later.  Points are looked up at the levels that their person's intervals
use, mostly a single one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import MS_PER_HOUR

DEFAULT_BIN_MS = 4 * MS_PER_HOUR
LEVEL_FACTOR = 4


def _with_level(intervals: DataFrame, start: str, end: str, bin_ms: int) -> DataFrame:
    """Intervals that have both ends in order, each with its ``_level``."""
    length = F.col(end).cast("double") - F.col(start).cast("double")
    level = F.ceil(F.log(float(LEVEL_FACTOR), length / bin_ms)).cast("int")
    return (intervals.filter(F.col(end) >= F.col(start))
            .withColumn("_level", F.greatest(F.lit(0), level)))


def _bin(time: Column, level: str, bin_ms: int) -> Column:
    return F.floor(time / (bin_ms * F.pow(F.lit(float(LEVEL_FACTOR)), F.col(level))))


def _touched_bins(start: str, end: str, level: str, bin_ms: int) -> Column:
    return F.explode(F.sequence(_bin(F.col(start), level, bin_ms), _bin(F.col(end), level, bin_ms)))


def points_in_intervals(points: DataFrame, intervals: DataFrame, point_time: str,
                        start: str, end: str, keys: Sequence[str] = ("subject_id",),
                        bin_ms: int = DEFAULT_BIN_MS) -> DataFrame:
    """Every (point, interval) pair with equal ``keys`` and
    ``start <= point_time <= end``, both ends included.

    Apart from ``keys`` the two inputs must have distinct column names.  NULL
    times match nothing; a point in overlapping intervals matches each.
    """
    keys = list(keys)
    ivs = _with_level(intervals, start, end, bin_ms)
    used = ivs.select(*keys, "_level").distinct()
    pts = (points.filter(F.col(point_time).isNotNull()).join(used, keys)
           .withColumn("_bin", _bin(F.col(point_time), "_level", bin_ms)))
    ivs = ivs.withColumn("_bin", _touched_bins(start, end, "_level", bin_ms))
    return (pts.join(ivs, [*keys, "_level", "_bin"])
            .filter(F.col(point_time).between(F.col(start), F.col(end)))
            .drop("_level", "_bin"))


def overlapping_pairs(intervals: DataFrame, id_col: str, start: str, end: str,
                      keys: Sequence[str] = ("subject_id",), extra: Sequence[str] = (),
                      bin_ms: int = DEFAULT_BIN_MS) -> DataFrame:
    """Pairs ``a``, ``b`` of intervals with equal ``keys``, ``a.id < b.id`` and
    ``a.start < b.end and b.start < a.end`` (touching ends do not overlap).

    Intervals with a NULL end or ``end < start`` are left out.  Output columns
    are the keys, then ``<col>_a`` and ``<col>_b`` for the id, start, end and
    ``extra`` columns.  A pair meets at the level of its longer interval and is
    emitted once, from the bin holding the later of the two starts, which both
    intervals cover.
    """
    keys = list(keys)
    cols = [id_col, start, end, *extra]
    ivs = _with_level(intervals.select(*keys, *cols), start, end, bin_ms)
    used = ivs.select(*keys, F.col("_level").alias("_at")).distinct()
    placed = (ivs.join(used, keys).filter(F.col("_at") >= F.col("_level"))
              .withColumn("_bin", _touched_bins(start, end, "_at", bin_ms))
              .withColumn("_own", F.col("_at") == F.col("_level")))

    def side(df, tag):
        return df.select(*keys, "_at", "_bin", *[F.col(c).alias(f"{c}_{tag}") for c in [*cols, "_own"]])

    long_id, other_id = F.col(f"{id_col}_l"), F.col(f"{id_col}_o")
    later_start = F.greatest(f"{start}_l", f"{start}_o")
    pairs = (side(placed.filter("_own"), "l").join(side(placed, "o"), [*keys, "_at", "_bin"])
             .filter((long_id != other_id) & (~F.col("_own_o") | (long_id < other_id))
                     & (F.col(f"{start}_l") < F.col(f"{end}_o")) & (F.col(f"{start}_o") < F.col(f"{end}_l"))
                     & (F.col("_bin") == _bin(later_start, "_at", bin_ms))))

    def of(first: Column, tag: str) -> list[Column]:
        return [F.when(first, F.col(f"{c}_l")).otherwise(F.col(f"{c}_o")).alias(f"{c}_{tag}") for c in cols]

    return pairs.select(*keys, *of(long_id < other_id, "a"), *of(long_id > other_id, "b"))
