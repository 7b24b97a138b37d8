"""Data-quality and freshness reports over the staged export tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import CALORIE_SOURCES, STAGED_TABLES
from vitalframe.functions import day_start_ms
from vitalframe.operators import freshness, quality
from vitalframe.operators.daily import calorie_values
from vitalframe.operators.history import record_versions
from vitalframe.plans.analytics import AS_OF, current
from vitalframe.sources.tables import read_table

AS_OF_MS = day_start_ms(AS_OF)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def export_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and duplicates per staged table, person and export."""
    return _union([quality.row_counts(read_table(spark, data_dir, name), name)
                   for name in STAGED_TABLES])


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step records added, removed and changed by each export."""
    return quality.snapshot_changes(read_table(spark, data_dir, "step_records"))


def late_synced_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step records that first appeared in a later export with an older start."""
    return quality.late_synced_records(read_table(spark, data_dir, "step_records"))


def published_views(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, str]]:
    """Current rows of each published table with its time column.

    calorie_records is split by ``source_table`` into its two export tables.
    """
    views = {}
    for name, staged in STAGED_TABLES.items():
        cur = current(spark, data_dir, name)
        if staged.partition_columns:
            for source in CALORIE_SOURCES:
                views[source] = (cur.filter(F.col("source_table") == source), staged.time_column)
        else:
            views[name] = (cur, staged.time_column)
    return views


def table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows, time range and days covered per published table and person."""
    return _union([quality.table_coverage(df, name, time_column)
                   for name, (df, time_column) in published_views(spark, data_dir).items()])


def freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each person's step data is fresh against a 72-hour threshold.

    Every person seen in any staged table or among the askers of questions gets
    a row; a person without step records is ``empty``.
    """
    ids = [read_table(spark, data_dir, name).select("subject_id")
           for name in [*STAGED_TABLES, "health_questions"]]
    subjects = _union(ids).filter(F.col("subject_id").isNotNull()).distinct()
    latest = freshness.latest_step_time(read_table(spark, data_dir, "step_records"))
    return freshness.freshness(latest, subjects, AS_OF_MS)


def glitch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible sensor values among current rows, per table and person:
    heart rate and resting heart rate outside 20-250 bpm, step records
    outside 0-50,000 steps."""
    return _union([
        quality.glitch_counts(current(spark, data_dir, "heart_rate_samples"),
                              "heart_rate_samples", "beats_per_minute", quality.PLAUSIBLE_BPM),
        quality.glitch_counts(current(spark, data_dir, "resting_heart_rates"),
                              "resting_heart_rates", "beats_per_minute", quality.PLAUSIBLE_BPM),
        quality.glitch_counts(current(spark, data_dir, "step_records"), "step_records", "count",
                              quality.PLAUSIBLE_STEPS_PER_RECORD),
    ])


def records_after_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records timed after their export's snapshot, per published table
    and person (a sign of a device clock running ahead)."""
    return _union([quality.records_after_snapshot(df, name, time_column)
                   for name, (df, time_column) in published_views(spark, data_dir).items()])


def zone_offset_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate records at which a person's time-zone offset changes."""
    return quality.zone_offset_changes(current(spark, data_dir, "heart_rate_records"))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every record over all exports, from which any past export can be restored."""
    values = {"step_records": "count", "heart_rate_records": "start_zone_offset", "sleep_sessions": "NULL",
              "exercise_sessions": "exercise_type", "resting_heart_rates": "beats_per_minute",
              "calorie_records": "coalesce(active_value, total_value)"}
    records = None
    for name, value in values.items():
        rows = read_table(spark, data_dir, name)
        if name == "calorie_records":
            rows = calorie_values(rows)
        if name == "resting_heart_rates":
            rows = rows.selectExpr("*", "time AS start_time", "CAST(NULL AS bigint) AS end_time")
        table = "source_table" if name == "calorie_records" else f"'{name}'"
        rows = rows.selectExpr(f"{table} AS table_name", "subject_id", "row_id", "start_time", "end_time",
                               f"CAST({value} AS double) AS value", "snapshot_ms")
        records = rows if records is None else records.unionByName(rows)
    return record_versions(records)
