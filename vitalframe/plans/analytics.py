"""Health analytics over the staged export tables.

Every job reads the staged tables of a data folder (``<data_dir>/<name>.parquet``),
keeps each person's current rows (newest export, duplicates once) and answers
one question.  ``AS_OF`` pins "today" for the relative windows so that results
are repeatable; pass another date to the operators for live use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalframe.catalog import STAGED_TABLES
from vitalframe.operators import correlations, coverage, daily, joins, local_time
from vitalframe.operators.snapshots import current_rows
from vitalframe.sources.tables import read_table

AS_OF = "2026-04-01"


def current(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Current rows of one staged table."""
    by = ("subject_id", *STAGED_TABLES[name].partition_columns)
    return current_rows(read_table(spark, data_dir, name), by)


def daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps per person and UTC day."""
    return daily.daily_steps(current(spark, data_dir, "step_records"))


def daily_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate sample count, min, mean and max per person and UTC day."""
    return daily.daily_heart_rate(current(spark, data_dir, "heart_rate_samples"))


def daily_resting_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resting heart-rate count, min, mean and max per person and UTC day."""
    return daily.daily_resting_heart_rate(current(spark, data_dir, "resting_heart_rates"))


def daily_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and active kcal per person and UTC day."""
    return daily.daily_calories(current(spark, data_dir, "calorie_records"))


def sleep_stage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep-stage hours per person, UTC day and stage label."""
    return daily.sleep_stage_hours(current(spark, data_dir, "sleep_stages"))


def daily_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row per person and day: steps, heart rate, resting heart
    rate, sleep and calories."""
    sources = [current(spark, data_dir, name) for name in
               ("step_records", "heart_rate_samples", "resting_heart_rates", "sleep_sessions",
                "calorie_records")]
    return daily.daily_health_summary(*sources)


def avg_daily_steps_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily step total this week, over days with data."""
    return daily.avg_daily_steps(current(spark, data_dir, "step_records"), daily.this_week(AS_OF))


def steps_last_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily step totals over the trailing week, in day order."""
    return daily.steps_in_window(current(spark, data_dir, "step_records"), daily.this_week(AS_OF))


def resting_hr_trend_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean resting heart rate over this month, in day order."""
    return daily.resting_hr_trend(current(spark, data_dir, "resting_heart_rates"),
                                  daily.this_month(AS_OF))


def deep_sleep_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep-sleep hours last week."""
    return daily.deep_sleep_hours(current(spark, data_dir, "sleep_stages"), daily.last_week(AS_OF))


def calories_this_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and active kcal this week, side by side."""
    return daily.calories_in_window(current(spark, data_dir, "calorie_records"),
                                    daily.this_week(AS_OF))


def busiest_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday with the highest mean daily step total over all history."""
    return daily.busiest_weekday(current(spark, data_dir, "step_records"))


def avg_sleep_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sleep-session length over all history, naps included."""
    return daily.avg_sleep_hours(current(spark, data_dir, "sleep_sessions"))


def exercise_type_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and hours per exercise type code."""
    return daily.exercise_type_hours(current(spark, data_dir, "exercise_sessions"))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep and exercise sessions with their duration in hours."""
    return daily.session_durations(current(spark, data_dir, "sleep_sessions"),
                                   current(spark, data_dir, "exercise_sessions"))


def deep_sleep_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep-sleep stages with their duration in hours."""
    return daily.deep_sleep_stages(current(spark, data_dir, "sleep_stages"))


def sleep_session_stage_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sleep session broken into hours per stage kind."""
    return daily.sleep_session_stage_mix(current(spark, data_dir, "sleep_sessions"),
                                         current(spark, data_dir, "sleep_stages"))


def heart_rate_samples_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each heart-rate sample with its parent record."""
    return joins.heart_rate_samples_joined(current(spark, data_dir, "heart_rate_records"),
                                           current(spark, data_dir, "heart_rate_samples"))


def sleep_stages_with_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sleep stage with its session, orphans kept."""
    return joins.sleep_stages_with_session(current(spark, data_dir, "sleep_stages"),
                                           current(spark, data_dir, "sleep_sessions"))


def workout_heart_rate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate samples inside each workout of the same person."""
    return joins.workout_samples(current(spark, data_dir, "heart_rate_samples"),
                                 current(spark, data_dir, "exercise_sessions"))


def peak_workout_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak heart rate per workout and per person."""
    return joins.peak_workout_heart_rate(current(spark, data_dir, "heart_rate_samples"),
                                         current(spark, data_dir, "exercise_sessions"))


def workout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workout with its hours and heart-rate samples."""
    return joins.workout_summary(current(spark, data_dir, "heart_rate_samples"),
                                 current(spark, data_dir, "exercise_sessions"))


def overlapping_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a person's workouts whose times overlap."""
    return joins.overlapping_workouts(current(spark, data_dir, "exercise_sessions"))


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose parent record is missing, per child table and person."""
    stages = joins.orphan_counts(current(spark, data_dir, "sleep_stages"),
                                 current(spark, data_dir, "sleep_sessions"), "sleep_stages")
    samples = joins.orphan_counts(current(spark, data_dir, "heart_rate_samples"),
                                  current(spark, data_dir, "heart_rate_records"),
                                  "heart_rate_samples")
    return stages.unionByName(samples)


def sleep_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sleep session's staged hours spent asleep."""
    return daily.sleep_efficiency(sleep_session_stage_mix(spark, data_dir))


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly digest: steps, active kcal, workout hours and sleep hours side by side."""
    return daily.weekly_activity(*[current(spark, data_dir, name) for name in
                                   ("step_records", "calorie_records", "exercise_sessions", "sleep_sessions")])


def resting_heart_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which resting heart rate is well above the person's month before."""
    return daily.resting_heart_rate_spikes(current(spark, data_dir, "resting_heart_rates"))


def sleep_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each person is asleep or awake at the same time on successive days."""
    return coverage.sleep_regularity(current(spark, data_dir, "sleep_sessions"))


def deduplicated_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily steps, workout time and sleep time, with what two apps recorded counted once."""
    return coverage.deduplicated_activity(*[current(spark, data_dir, name) for name in
                                            ("step_records", "exercise_sessions", "sleep_sessions")])


def local_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's typical week, hour by hour in their own local time."""
    return local_time.week_profile(*[current(spark, data_dir, name) for name in
                                     ("step_records", "heart_rate_records", "heart_rate_samples")])


def daily_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of a person's daily measures move together, on the same day or the day after."""
    return correlations.daily_correlations(daily_health_summary(spark, data_dir))
