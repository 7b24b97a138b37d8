"""Per-person, per-UTC-day summaries and the trailing-window questions.

All inputs are *current* rows (see :mod:`vitalframe.operators.snapshots`).
Every aggregate here is a plain hash aggregate: Spark computes partial results
map-side and shuffles one row per person, day and task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.catalog import ACTIVE_CALORIES, TOTAL_CALORIES
from vitalframe.functions import (MS_PER_HOUR, day_start_ms, duration_hours, event_day,
                                  sleep_stage_label, weekday_name)


# ---------------------------------------------------------------- windows

def _as_date(as_of) -> _dt.date:
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of)[:10])


def window_bounds(as_of, days_back: int, days_forward_end: int = 0) -> tuple[int, int]:
    """Half-open millisecond bounds of the UTC dates ``as_of - days_back`` to
    ``as_of - days_forward_end`` inclusive."""
    d = _as_date(as_of)
    lo = day_start_ms(d - _dt.timedelta(days=days_back))
    hi = day_start_ms(d - _dt.timedelta(days=days_forward_end - 1))
    return lo, hi


def this_week(as_of) -> tuple[int, int]:
    """Dates ``as_of - 7`` to ``as_of`` (eight dates)."""
    return window_bounds(as_of, 7)


def last_week(as_of) -> tuple[int, int]:
    """Dates ``as_of - 14`` to ``as_of - 8``."""
    return window_bounds(as_of, 14, 8)


def this_month(as_of) -> tuple[int, int]:
    """Dates ``as_of - 30`` to ``as_of``."""
    return window_bounds(as_of, 30)


def trailing_window(df: DataFrame, time_column: str, bounds: tuple[int, int]) -> DataFrame:
    """Rows whose raw millisecond time lies in ``[lo, hi)``.

    Comparing the bare long column keeps the filter pushable to Parquet.
    """
    lo, hi = bounds
    return df.filter((F.col(time_column) >= F.lit(lo)) & (F.col(time_column) < F.lit(hi)))


# ---------------------------------------------------------------- daily totals

def daily_steps(steps: DataFrame) -> DataFrame:
    """Steps per person and start day; NULL counts ignored, days without rows absent."""
    return (steps.filter(F.col("start_time").isNotNull())
            .groupBy("subject_id", event_day("start_time").alias("day"))
            .agg(F.sum("count").alias("steps")))


def _bpm_summary(df: DataFrame, time_column: str) -> DataFrame:
    return (df.filter(F.col(time_column).isNotNull())
            .groupBy("subject_id", event_day(time_column).alias("day"))
            .agg(F.count("beats_per_minute").alias("n"),
                 F.min("beats_per_minute").alias("min_bpm"),
                 F.avg("beats_per_minute").alias("avg_bpm"),
                 F.max("beats_per_minute").alias("max_bpm")))


def daily_heart_rate(samples: DataFrame) -> DataFrame:
    """Count, min, mean and max of heart-rate samples per person and day.

    Glitch values are kept, and samples count whether or not their parent
    record exists.
    """
    return _bpm_summary(samples, "epoch_millis")


def daily_resting_heart_rate(resting: DataFrame) -> DataFrame:
    return _bpm_summary(resting, "time")


def calorie_values(calories: DataFrame) -> DataFrame:
    """Split calorie rows into ``total_value`` and ``active_value`` columns.

    Active calories are read from ``active_calories_burned``, or from ``energy``
    for exports that stored them there.
    """
    src = F.col("source_table")
    return calories.select(
        "*",
        F.when(src == TOTAL_CALORIES, F.col("energy")).alias("total_value"),
        F.when(src == ACTIVE_CALORIES,
               F.coalesce(F.col("active_calories_burned"), F.col("energy"))).alias("active_value"))


def daily_calories(calories: DataFrame) -> DataFrame:
    """Total and active kcal per person and day, side by side, never added."""
    return (calorie_values(calories).filter(F.col("start_time").isNotNull())
            .groupBy("subject_id", event_day("start_time").alias("day"))
            .agg(F.sum("total_value").alias("total_kcal"),
                 F.sum("active_value").alias("active_kcal")))


def _sum_hours(start: str, end: str):
    ms = F.when(F.col(start).isNotNull() & F.col(end).isNotNull(), F.col(end) - F.col(start))
    return F.sum(ms).cast("double") / F.lit(float(MS_PER_HOUR))


def sleep_stage_hours(stages: DataFrame) -> DataFrame:
    """Hours per person, start day and stage label (NULL code is its own group)."""
    return (stages.filter(F.col("stage_start_time").isNotNull())
            .groupBy("subject_id", event_day("stage_start_time").alias("day"),
                     sleep_stage_label("stage_type").alias("stage"))
            .agg(_sum_hours("stage_start_time", "stage_end_time").alias("hours")))


def daily_sleep_hours(sessions: DataFrame) -> DataFrame:
    return (sessions.filter(F.col("start_time").isNotNull())
            .groupBy("subject_id", event_day("start_time").alias("day"))
            .agg(_sum_hours("start_time", "end_time").alias("sleep_hours")))


def daily_health_summary(steps: DataFrame, samples: DataFrame, resting: DataFrame,
                         sleep: DataFrame, calories: DataFrame) -> DataFrame:
    """One dashboard row per person and day across five sources.

    Instead of chaining four full outer joins (each a shuffle), the sources are
    projected to one shape, unioned, and aggregated once by person and day.
    A source without rows for a day leaves its columns NULL.
    """
    measures = {"steps": "long", "bpm": "long", "resting": "long", "sleep_ms": "long",
                "total_value": "double", "active_value": "double"}

    def shape(df, time_column, **given):
        return df.filter(F.col(time_column).isNotNull()).select(
            "subject_id", event_day(time_column).alias("day"),
            *[given.get(name, F.lit(None)).cast(kind).alias(name)
              for name, kind in measures.items()])

    sleep_ms = F.when(F.col("end_time").isNotNull(), F.col("end_time") - F.col("start_time"))
    cal = calorie_values(calories)
    unioned = (shape(steps, "start_time", steps=F.col("count"))
               .unionByName(shape(samples, "epoch_millis", bpm=F.col("beats_per_minute")))
               .unionByName(shape(resting, "time", resting=F.col("beats_per_minute")))
               .unionByName(shape(sleep, "start_time", sleep_ms=sleep_ms))
               .unionByName(shape(cal, "start_time", total_value=F.col("total_value"),
                                  active_value=F.col("active_value"))))
    return (unioned.groupBy("subject_id", "day")
            .agg(F.sum("steps").alias("steps"),
                 F.avg("bpm").alias("avg_bpm"),
                 F.avg("resting").alias("resting_bpm"),
                 (F.sum("sleep_ms").cast("double") / F.lit(float(MS_PER_HOUR))).alias("sleep_hours"),
                 F.sum("total_value").alias("total_kcal"),
                 F.sum("active_value").alias("active_kcal")))


def weekly_activity(steps: DataFrame, calories: DataFrame, workouts: DataFrame, sleep: DataFrame) -> DataFrame:
    """Steps, active kcal, workout hours and sleep hours per person and ISO week.

    A row counts wholly in the week (Monday to Sunday, UTC) it starts in.  A week
    has a row when any source has one, and null for measures without a value.
    """
    measures = {"steps": "long", "active_kcal": "double", "workout_ms": "long", "sleep_ms": "long"}

    def shape(df, name, value):
        return df.filter(F.col("start_time").isNotNull()).select(
            "subject_id", F.trunc(event_day("start_time"), "week").alias("week_start"),
            *[(value if n == name else F.lit(None)).cast(kind).alias(n) for n, kind in measures.items()])

    length = F.col("end_time") - F.col("start_time")
    active = calorie_values(calories.filter(F.col("source_table") == ACTIVE_CALORIES))
    rows = (shape(steps, "steps", F.col("count")).unionByName(shape(active, "active_kcal", F.col("active_value")))
            .unionByName(shape(workouts, "workout_ms", length)).unionByName(shape(sleep, "sleep_ms", length)))
    return rows.groupBy("subject_id", "week_start").agg(
        F.sum("steps").alias("steps"), F.sum("active_kcal").alias("active_kcal"),
        (F.sum("workout_ms") / F.lit(float(MS_PER_HOUR))).alias("workout_hours"),
        (F.sum("sleep_ms") / F.lit(float(MS_PER_HOUR))).alias("sleep_hours"))


def resting_heart_rate_spikes(resting: DataFrame, days: int = 30, min_days: int = 7, rise: int = 5) -> DataFrame:
    """Days whose mean resting heart rate is at least ``rise`` above the person's
    mean over the ``days`` dates before, of which ``min_days`` must have readings.

    Readings are first reduced to one row per person and day.  The comparison uses
    whole numbers, so rounding never decides it.
    """
    daily = (resting.filter(F.col("time").isNotNull() & F.col("beats_per_minute").isNotNull())
             .groupBy("subject_id", event_day("time").alias("day"))
             .agg(F.sum("beats_per_minute").alias("total"), F.count("*").alias("n")))
    before = Window.partitionBy("subject_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    compared = daily.select("*", F.sum("total").over(before).alias("base_total"), F.sum("n").over(before).alias("base_n"),
                            F.count("*").over(before).alias("base_days"))
    total, n, base_total, base_n = (F.col(c) for c in ("total", "n", "base_total", "base_n"))
    return (compared.filter((F.col("base_days") >= min_days) & (total * base_n - base_total * n >= rise * n * base_n))
            .select("subject_id", "day", (total / n).alias("avg_bpm"), (base_total / base_n).alias("baseline_bpm"),
                    (total / n - base_total / base_n).alias("rise_bpm")))


# ---------------------------------------------------------------- questions

def avg_daily_steps(steps: DataFrame, bounds: tuple[int, int]) -> DataFrame:
    """Mean of daily step totals in a window, over days that have a total."""
    totals = daily_steps(trailing_window(steps, "start_time", bounds))
    return (totals.filter(F.col("steps").isNotNull()).groupBy("subject_id")
            .agg(F.avg("steps").alias("avg_steps"), F.count("*").alias("n_days")))


def steps_in_window(steps: DataFrame, bounds: tuple[int, int]) -> DataFrame:
    """Daily step totals in a window, in person and day order."""
    return (daily_steps(trailing_window(steps, "start_time", bounds))
            .orderBy("subject_id", "day"))


def resting_hr_trend(resting: DataFrame, bounds: tuple[int, int]) -> DataFrame:
    """Daily mean resting heart rate in a window, in person and day order."""
    rows = trailing_window(resting, "time", bounds)
    return (rows.groupBy("subject_id", event_day("time").alias("day"))
            .agg(F.avg("beats_per_minute").alias("avg_bpm"))
            .orderBy("subject_id", "day"))


def deep_sleep_hours(stages: DataFrame, bounds: tuple[int, int]) -> DataFrame:
    """Deep-sleep hours of stages starting in a window (a stage counts by its start)."""
    deep = trailing_window(stages, "stage_start_time", bounds).filter(F.col("stage_type") == 5)
    return deep.groupBy("subject_id").agg(
        _sum_hours("stage_start_time", "stage_end_time").alias("deep_hours"))


def calories_in_window(calories: DataFrame, bounds: tuple[int, int]) -> DataFrame:
    """Total and active kcal in a window, side by side; a kind without values is NULL."""
    vals = calorie_values(trailing_window(calories, "start_time", bounds))
    vals = vals.filter(F.col("total_value").isNotNull() | F.col("active_value").isNotNull())
    return vals.groupBy("subject_id").agg(F.sum("total_value").alias("total_kcal"),
                                          F.sum("active_value").alias("active_kcal"))


def busiest_weekday(steps: DataFrame) -> DataFrame:
    """Weekday with the highest mean daily step total; ties go to the earlier
    weekday, Sunday first.

    The pick is a ``max`` over ``(avg_steps, -weekday)`` structs, an ordinary
    aggregate rather than a window over each person's rows.
    """
    totals = daily_steps(steps).filter(F.col("steps").isNotNull())
    per_weekday = (totals.groupBy("subject_id", F.dayofweek("day").alias("dow"))
                   .agg(F.avg("steps").alias("avg_steps")))
    best = per_weekday.groupBy("subject_id").agg(
        F.max(F.struct("avg_steps", (-F.col("dow")).alias("neg_dow"))).alias("best"))
    return best.select("subject_id",
                       weekday_name(-F.col("best.neg_dow")).alias("weekday"),
                       F.col("best.avg_steps").alias("avg_steps"))


# ---------------------------------------------------------------- sessions

def _complete(df: DataFrame, start="start_time", end="end_time") -> DataFrame:
    return df.filter(F.col(start).isNotNull() & F.col(end).isNotNull())


def avg_sleep_hours(sessions: DataFrame) -> DataFrame:
    """Mean session length per person over all history; naps count."""
    s = _complete(sessions)
    return s.groupBy("subject_id").agg(
        (F.sum(F.col("end_time") - F.col("start_time")).cast("double")
         / F.lit(float(MS_PER_HOUR)) / F.count("*")).alias("avg_hours"),
        F.count("*").alias("n_sessions"))


def exercise_type_hours(sessions: DataFrame) -> DataFrame:
    """Sessions and hours per person and exercise type code (NULL is a group)."""
    s = _complete(sessions)
    return s.groupBy("subject_id", "exercise_type").agg(
        F.count("*").alias("sessions"), _sum_hours("start_time", "end_time").alias("hours"))


def session_durations(sleep: DataFrame, exercise: DataFrame) -> DataFrame:
    """Sleep and exercise sessions with their duration in hours."""
    def rows(df, kind):
        return df.select(F.lit(kind).alias("kind"), "subject_id", "row_id", "start_time",
                         duration_hours("start_time", "end_time").alias("hours"))
    return rows(sleep, "sleep").unionByName(rows(exercise, "exercise"))


def deep_sleep_stages(stages: DataFrame) -> DataFrame:
    """Deep-sleep stages (code 5) with their duration in hours."""
    return stages.filter(F.col("stage_type") == 5).select(
        "subject_id", "parent_key", "stage_start_time", "stage_end_time",
        duration_hours("stage_start_time", "stage_end_time").alias("hours"))


STAGE_MIX_COLUMNS = {1: "awake_hours", 4: "light_hours", 5: "deep_hours", 6: "rem_hours"}


def sleep_session_stage_mix(sessions: DataFrame, stages: DataFrame) -> DataFrame:
    """Hours of awake, light, deep, REM and other stages in each sleep session.

    Stages are first reduced to one row per session (a map-side-combined
    aggregate), so the join to sessions moves one row per session, not one per
    stage.
    """
    ms = F.col("stage_end_time") - F.col("stage_start_time")
    usable = stages.filter(F.col("stage_start_time").isNotNull()
                           & F.col("stage_end_time").isNotNull()
                           & F.col("stage_type").isNotNull()
                           & F.col("parent_key").isNotNull())
    known = list(STAGE_MIX_COLUMNS)
    sums = [F.sum(F.when(F.col("stage_type") == code, ms)).alias(name)
            for code, name in STAGE_MIX_COLUMNS.items()]
    sums.append(F.sum(F.when(~F.col("stage_type").isin(known), ms)).alias("other_hours"))
    per_session = (usable.groupBy("subject_id", F.col("parent_key").alias("row_id")).agg(*sums))
    out = sessions.select("subject_id", "row_id",
                          duration_hours("start_time", "end_time").alias("session_hours"))
    joined = out.join(per_session, ["subject_id", "row_id"], "left")
    names = [*STAGE_MIX_COLUMNS.values(), "other_hours"]
    return joined.select("subject_id", "row_id", "session_hours",
                         *[(F.coalesce(F.col(n), F.lit(0)).cast("double")
                            / F.lit(float(MS_PER_HOUR))).alias(n) for n in names])


def sleep_efficiency(mix: DataFrame) -> DataFrame:
    """Per sleep session, the share of staged hours spent asleep (light, deep
    and REM) against awake and unlabelled stages; NULL without staged hours.

    ``mix`` is the output of :func:`sleep_session_stage_mix`.
    """
    asleep = F.col("light_hours") + F.col("deep_hours") + F.col("rem_hours")
    staged = asleep + F.col("awake_hours") + F.col("other_hours")
    return mix.select("subject_id", "row_id", asleep.alias("asleep_hours"),
                      staged.alias("staged_hours"),
                      F.when(staged != 0, asleep / staged).alias("efficiency"))
