"""Parent/child joins and workout joins.

Child series (heart-rate samples, sleep stages, route points) carry a
``parent_key`` equal to their parent's ``row_id``.  Row ids are only unique
within one person's export, so every join also matches ``subject_id``; the
composite key spreads a heavy user's rows over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import duration_hours
from vitalframe.operators.intervals import overlapping_pairs, points_in_intervals


def attach_parent(child: DataFrame, parent: DataFrame, child_cols: Sequence[str],
                  parent_cols: dict[str, str], how: str = "inner") -> DataFrame:
    """Join children to parents on ``subject_id`` and ``parent_key = row_id``.

    ``parent_cols`` maps parent columns to their output names.  ``how='left'``
    keeps orphans with NULL parent columns.
    """
    p = parent.select(F.col("subject_id").alias("_p_subject"), F.col("row_id").alias("_p_row"),
                      *[F.col(src).alias(dst) for src, dst in parent_cols.items()])
    cond = ((F.col("subject_id") == F.col("_p_subject"))
            & (F.col("parent_key") == F.col("_p_row")))
    joined = child.join(p, cond, how)
    return joined.select(*child_cols, *parent_cols.values())


def heart_rate_samples_joined(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Each sample with its parent heart-rate record; samples keep their own time."""
    s = samples.select("subject_id", "parent_key", "beats_per_minute", "epoch_millis")
    r = records.select(F.col("subject_id").alias("_p_subject"), "row_id", "start_time",
                       "end_time", "start_zone_offset")
    joined = s.join(r, (F.col("subject_id") == F.col("_p_subject"))
                    & (F.col("parent_key") == F.col("row_id")), "inner")
    return joined.select("subject_id", "row_id", "start_time", "end_time", "start_zone_offset",
                         "beats_per_minute", "epoch_millis")


def sleep_stages_with_session(stages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each stage with its session's times; stages without a session are kept."""
    return attach_parent(
        stages, sessions,
        ["subject_id", "parent_key", "stage_type", "stage_start_time", "stage_end_time"],
        {"start_time": "session_start_time", "end_time": "session_end_time"}, how="left")


def routes_with_session(routes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each route point with its workout's times; points without one are kept."""
    return attach_parent(
        routes, sessions,
        ["subject_id", "parent_key", "timestamp_millis", "longitude", "latitude", "altitude"],
        {"start_time": "session_start_time", "end_time": "session_end_time"}, how="left")


def orphan_counts(child: DataFrame, parent: DataFrame, table_name: str) -> DataFrame:
    """Per person: child rows, and those whose parent row is missing.

    The parent side is reduced to its distinct keys before the join; a NULL
    ``parent_key`` never matches and so counts as an orphan.
    """
    keys = (parent.select(F.col("subject_id").alias("_p_subject"),
                          F.col("row_id").alias("_p_row"))
            .filter(F.col("_p_row").isNotNull()).distinct()
            .withColumn("_found", F.lit(True)))
    cond = ((F.col("subject_id") == F.col("_p_subject"))
            & (F.col("parent_key") == F.col("_p_row")))
    joined = child.select("subject_id", "parent_key").join(keys, cond, "left")
    return joined.groupBy("subject_id").agg(
        F.count("*").alias("child_rows"),
        F.count_if(F.col("_found").isNull()).alias("orphan_rows")).select(
        F.lit(table_name).alias("table_name"), "subject_id", "child_rows", "orphan_rows")


def _session_side(sessions: DataFrame) -> DataFrame:
    return sessions.select("subject_id", F.col("row_id").alias("session_row_id"),
                           F.col("start_time").alias("session_start"),
                           F.col("end_time").alias("session_end"), "exercise_type")


def workout_samples(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Heart-rate samples inside each workout of the same person, ends included."""
    pts = samples.select("subject_id", "epoch_millis", "beats_per_minute")
    pairs = points_in_intervals(pts, _session_side(sessions), "epoch_millis",
                                "session_start", "session_end")
    return pairs.select("subject_id", F.col("session_row_id").alias("row_id"), "exercise_type",
                        "epoch_millis", "beats_per_minute")


def _per_workout(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    pts = samples.filter(F.col("beats_per_minute").isNotNull())
    return (workout_samples(pts, sessions).groupBy("subject_id", "row_id")
            .agg(F.max("beats_per_minute").alias("peak_bpm"),
                 F.count("*").alias("n_samples"),
                 F.avg("beats_per_minute").alias("avg_bpm")))


def peak_workout_heart_rate(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Peak heart rate per workout, and the person's overall peak.

    The overall peak is a second, tiny aggregate joined back on the person,
    rather than a window that would gather all of one person's workouts.
    """
    per = _per_workout(samples, sessions)
    overall = per.groupBy("subject_id").agg(F.max("peak_bpm").alias("overall_peak_bpm"))
    return per.join(overall, "subject_id").select(
        "subject_id", "row_id", "peak_bpm", "n_samples", "overall_peak_bpm")


def workout_summary(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every workout with its hours and the heart-rate samples recorded in it."""
    per = _per_workout(samples, sessions)
    base = sessions.select("subject_id", "row_id", "exercise_type", "start_time",
                           duration_hours("start_time", "end_time").alias("hours"))
    return base.join(per, ["subject_id", "row_id"], "left").select(
        "subject_id", "row_id", "exercise_type", "start_time", "hours",
        F.coalesce(F.col("n_samples"), F.lit(0)).alias("n_samples"), "avg_bpm", "peak_bpm")


def overlapping_workouts(sessions: DataFrame) -> DataFrame:
    """Pairs of a person's workouts whose time ranges overlap."""
    pairs = overlapping_pairs(sessions, "row_id", "start_time", "end_time",
                              extra=["exercise_type"])
    return pairs.select(
        "subject_id", "row_id_a", "row_id_b",
        (F.least("end_time_a", "end_time_b") - F.greatest("start_time_a", "start_time_b"))
        .alias("overlap_ms"),
        F.coalesce(F.col("exercise_type_a") == F.col("exercise_type_b"), F.lit(False))
        .alias("same_type"))

