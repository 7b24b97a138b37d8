"""Freshness of each person's published step data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import record_age_hours

THRESHOLD_HOURS = 72


def latest_step_time(steps: DataFrame) -> DataFrame:
    """Newest ``start_time`` among each person's newest export.

    A hash aggregate per (person, export) reduces the rows map-side to one per
    export; the newest export's value is then picked from those few rows with
    a ``max`` over ``(snapshot_ms, latest)`` structs.
    """
    per_export = steps.groupBy("subject_id", "snapshot_ms").agg(
        F.max("start_time").alias("latest"))
    best = F.max(F.struct("snapshot_ms", "latest"))
    return per_export.groupBy("subject_id").agg(best.alias("_b")).select(
        "subject_id", F.col("_b.latest").alias("latest_record"))


def freshness(latest: DataFrame, subjects: DataFrame, as_of_ms: int,
              threshold_hours: int = THRESHOLD_HOURS) -> DataFrame:
    """``fresh`` when the newest record is under the threshold old (future
    records included), ``stale`` otherwise, ``empty`` without records."""
    age = F.lit(as_of_ms) - F.col("latest_record")
    status = (F.when(F.col("latest_record").isNull(), F.lit("empty"))
              .when(age < F.lit(threshold_hours * 3_600_000), F.lit("fresh"))
              .otherwise(F.lit("stale")))
    return subjects.join(latest, "subject_id", "left").select(
        "subject_id", status.alias("status"), "latest_record",
        record_age_hours(age).alias("age_hours"),
        F.lit(threshold_hours).cast("int").alias("threshold_hours"))
