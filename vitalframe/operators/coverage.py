"""Time that a person's intervals cover, overlaps counted once."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions import duration_hours

DAY_MS = 86_400_000


def newly_covered(keys: list[str], start: Column, end: Column) -> Column:
    """Milliseconds of each interval that no earlier one of its group covers.

    Intervals without both times, or that don't end after their start, cover nothing.
    """
    valid = end > start
    before = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    covered_until = F.max(F.when(valid, end)).over(before)
    return F.when(valid, F.greatest(end - F.greatest(start, covered_until), F.lit(0)))


def sleep_regularity(sessions: DataFrame, shift_ms: int = DAY_MS) -> DataFrame:
    """How often each person is in the same state, asleep or awake, as a day later.

    ``sessions`` are current sleep sessions; naps count, and so does every moment
    between the first start and the last end.  Each session also enters a day early.
    Sorted starts and ends of both then cut the time into stretches in which neither
    state changes.
    """
    valid = sessions.where("end_time > start_time").select("subject_id", "start_time", "end_time")
    span = (valid.groupBy("subject_id").agg(F.min("start_time").alias("first"), (F.max("end_time") - shift_ms).alias("last"))
            .where("last > first"))
    changes = F.array(*[F.struct((F.col(c) - shift).alias("at"), F.lit(sign * (shift == 0)).alias("today"),
                                 F.lit(sign * (shift != 0)).alias("tomorrow"))
                        for c, sign in (("start_time", 1), ("end_time", -1)) for shift in (0, shift_ms)])
    moments = (valid.select("subject_id", F.inline(changes)).groupBy("subject_id", "at")
               .agg(F.sum("today").alias("today"), F.sum("tomorrow").alias("tomorrow")))
    in_time = Window.partitionBy("subject_id").orderBy("at")
    stretches = moments.select("subject_id", "at", F.lead("at").over(in_time).alias("until"),
                               ((F.sum("today").over(in_time) > 0) == (F.sum("tomorrow").over(in_time) > 0)).alias("same"))
    within = F.greatest(F.least("until", "last") - F.greatest("at", "first"), F.lit(0))
    share = F.col("same_ms") / (F.col("last") - F.col("first"))
    return (stretches.where("same").join(span, "subject_id").groupBy("subject_id", "first", "last")
            .agg(F.sum(within).alias("same_ms")).join(span, ["subject_id", "first", "last"], "right")
            .withColumn("same_ms", F.coalesce("same_ms", F.lit(0)))
            .select("subject_id", duration_hours(F.col("first"), F.col("last")).alias("compared_hours"),
                    share.alias("same_share"), (200 * share - 100).alias("regularity")))


def segment_summary(segments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Repetitions, weight moved, active time and rest of each workout's segments.

    Rest is the time between the first start and the last end in which no segment ran.
    Measures that no segment has are null, and so is the type of a workout that is
    missing.
    """
    key = ["subject_id", "parent_key"]
    start, end = F.col("segment_start_time"), F.col("segment_end_time")
    timed = end > start
    kg = F.col("weight_grams") / 1000
    sums = (segments.where("parent_key IS NOT NULL").withColumn("_active", newly_covered(key, start, end))
            .groupBy(*key).agg(
                F.count("*").alias("segments"), F.sum("repetitions_count").alias("repetitions"),
                F.max(kg).alias("heaviest_kg"), F.sum(F.col("repetitions_count") * kg).alias("volume_kg"),
                F.sum("_active").alias("_active"),
                (F.max(F.when(timed, end)) - F.min(F.when(timed, start))).alias("_span")))
    types = sessions.groupBy("subject_id", F.col("row_id").alias("parent_key")).agg(F.min("exercise_type").alias("exercise_type"))
    return sums.join(types, key, "left").select(
        "subject_id", F.col("parent_key").alias("row_id"), "exercise_type", "segments", "repetitions", "heaviest_kg",
        "volume_kg", duration_hours(F.lit(0), F.col("_active")).alias("active_hours"),
        duration_hours(F.col("_active"), F.col("_span")).alias("rest_hours"))


def by_day(intervals: DataFrame, *extra: str) -> DataFrame:
    """Intervals that end after their start, cut at midnight (UTC), with the ``day`` of each part."""
    first, last = F.floor(F.col("start_time") / DAY_MS), F.floor((F.col("end_time") - 1) / DAY_MS)
    parts = (intervals.where("end_time > start_time")
             .select("subject_id", "start_time", "end_time", *extra, F.explode(F.sequence(first, last)).alias("_day")))
    return parts.select("subject_id", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
                        F.greatest("start_time", F.col("_day") * DAY_MS).alias("start_time"),
                        F.least("end_time", (F.col("_day") + 1) * DAY_MS).alias("end_time"), *extra)


def highest_rate_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per person and day, the sum over time of the highest rate among the intervals that run.

    Rows (subject_id, day, start_time, end_time, rate) come sorted in this order.  Only
    intervals that run at the moment reached, or that a faster one hides until then, are held.
    """
    group, running, reached, total = None, [], 0, 0.0

    def advance(until: float) -> None:
        nonlocal reached, total
        while running and reached < until:
            rate, end = running[0]
            if end <= reached:
                heapq.heappop(running)
                continue
            stop = min(end, until)
            total -= rate * (stop - reached)
            reached = stop
        reached = until

    for batch in batches:
        done = []
        for subject, day, start, end, rate in zip(*(column.to_pylist() for column in batch.columns)):
            if (subject, day) != group:
                if group:
                    advance(math.inf)
                    done.append((*group, total))
                group, running, reached, total = (subject, day), [], start, 0.0
            advance(start)
            if not (running and running[0][0] <= -rate and running[0][1] >= end):
                heapq.heappush(running, (-rate, end))
        yield _totals(done)
    if group:
        advance(math.inf)
        yield _totals([(*group, total)])


def _totals(rows: list[tuple]) -> pa.RecordBatch:
    subjects, days, steps = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(subjects, pa.int64()), pa.array(days, pa.date32()), pa.array(steps, pa.float64())],
                           ["subject_id", "day", "steps"])


def deduplicated_activity(steps: DataFrame, workouts: DataFrame, sleep: DataFrame) -> DataFrame:
    """Steps, workout hours and sleep hours per person and UTC day, each moment counted once.

    All inputs are current rows.  A step record spreads its count evenly over its time,
    and where several overlap, the one with the most steps per millisecond counts.  Rows
    across midnight are split between the days.  Rows without both times, or that don't
    end after their start, are left out, as are step records without a count.  A measure
    without a row on a day is null.
    """
    # Records of the same time are first reduced to the largest, so copies cost no sorting.
    largest = (steps.where("count IS NOT NULL AND end_time > start_time")
               .groupBy("subject_id", "start_time", "end_time").agg(F.max("count").alias("count"))
               .withColumn("rate", F.col("count") / (F.col("end_time") - F.col("start_time"))))
    order = ["subject_id", "day", "start_time", "end_time", "rate"]
    counted = (by_day(largest, "rate").select(*order).repartition("subject_id", "day").sortWithinPartitions(*order)
               .mapInArrow(highest_rate_totals, "subject_id long, day date, steps double"))

    def hours(df: DataFrame, name: str) -> DataFrame:
        new = newly_covered(["subject_id", "day"], F.col("start_time"), F.col("end_time"))
        return (by_day(df).distinct().withColumn("_new", new).groupBy("subject_id", "day")
                .agg(duration_hours(F.lit(0), F.sum("_new")).alias(name)))

    rows = (counted.unionByName(hours(workouts, "workout_hours"), allowMissingColumns=True)
            .unionByName(hours(sleep, "sleep_hours"), allowMissingColumns=True))
    return rows.groupBy("subject_id", "day").agg(*[F.max(c).alias(c) for c in ("steps", "workout_hours", "sleep_hours")])
