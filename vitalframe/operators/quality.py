"""Data-quality reports over staged export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions import event_day


def row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and duplicates per person and export of one table.

    Grouping by every column treats NULLs as equal; the partial aggregate
    collapses duplicates map-side before the shuffle.
    """
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    per_export = per_row.groupBy("subject_id", "snapshot_ms").agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"))
    dup = F.col("rows") - F.col("distinct_rows")
    return per_export.select(F.lit(table_name).alias("table_name"), "subject_id", "snapshot_ms",
                             "rows", "distinct_rows", dup.alias("duplicate_rows"),
                             (dup > 0).alias("redelivered"))


def export_sequence(df: DataFrame) -> DataFrame:
    """Each person's exports with the previous one: ``(subject_id, snapshot_ms,
    prev_snapshot_ms)``.

    The window runs over distinct exports only (a handful per person), never
    over the person's rows.
    """
    exports = df.select("subject_id", "snapshot_ms").distinct()
    w = Window.partitionBy("subject_id").orderBy("snapshot_ms")
    return exports.withColumn("prev_snapshot_ms", F.lag("snapshot_ms").over(w))


def snapshot_changes(steps: DataFrame) -> DataFrame:
    """What each export changed against the person's previous export.

    Rows are matched by ``row_id``: the previous export's rows are re-keyed to
    the export that follows it, and one full outer join on
    ``(person, export, row_id)`` classifies every row as added, removed,
    changed or unchanged.
    """
    rows = steps.select("subject_id", "snapshot_ms", "row_id", "start_time", "end_time",
                        "count").distinct()
    seq = export_sequence(rows)
    cur = rows.join(seq, ["subject_id", "snapshot_ms"])
    nxt = seq.filter(F.col("prev_snapshot_ms").isNotNull()).select(
        "subject_id", F.col("snapshot_ms").alias("_next"),
        F.col("prev_snapshot_ms").alias("_this"))
    earlier = rows.select("subject_id", F.col("snapshot_ms").alias("_this"), "row_id",
                          F.col("start_time").alias("p_start"), F.col("end_time").alias("p_end"),
                          F.col("count").alias("p_count"))
    prev = (earlier.join(nxt, ["subject_id", "_this"])
            .select("subject_id", F.col("_next").alias("snapshot_ms"), "row_id", "p_start",
                    "p_end", "p_count", F.lit(True).alias("_in_prev")))
    cur = cur.withColumn("_in_cur", F.lit(True))
    both = cur.join(prev, ["subject_id", "snapshot_ms", "row_id"], "full")
    in_cur = F.coalesce(F.col("_in_cur"), F.lit(False))
    in_prev = F.coalesce(F.col("_in_prev"), F.lit(False))
    same = (F.col("start_time").eqNullSafe(F.col("p_start"))
            & F.col("end_time").eqNullSafe(F.col("p_end"))
            & F.col("count").eqNullSafe(F.col("p_count")))
    counts = both.groupBy("subject_id", "snapshot_ms").agg(
        F.count_if(in_cur).alias("rows"),
        F.count_if(in_cur & ~in_prev).alias("added"),
        F.count_if(in_prev & ~in_cur).alias("removed"),
        F.count_if(in_cur & in_prev & ~same).alias("changed"))
    return counts.join(seq, ["subject_id", "snapshot_ms"]).select(
        "subject_id", "snapshot_ms", "prev_snapshot_ms", "rows", "added", "removed", "changed")


def late_synced_records(steps: DataFrame) -> DataFrame:
    """Records first seen in a later export although they started before the
    previous export was taken."""
    # Rows of one record within one export are copies, so the start time at
    # the first snapshot is well defined; min_by keeps this a hash aggregate.
    first = steps.groupBy("subject_id", "row_id").agg(
        F.min("snapshot_ms").alias("first_snapshot_ms"),
        F.min_by("start_time", "snapshot_ms").alias("start_time"))
    seq = export_sequence(steps).select(
        "subject_id", F.col("snapshot_ms").alias("first_snapshot_ms"), "prev_snapshot_ms")
    late = first.join(seq, ["subject_id", "first_snapshot_ms"]).filter(
        F.col("prev_snapshot_ms").isNotNull() & (F.col("start_time") < F.col("prev_snapshot_ms")))
    return late.select("subject_id", "row_id", "start_time", "first_snapshot_ms",
                       "prev_snapshot_ms",
                       (F.col("first_snapshot_ms") - F.col("start_time")).alias("lag_ms"))


def table_coverage(current: DataFrame, table_name: str, time_column: str) -> DataFrame:
    """Rows, first and last time and distinct UTC days per person of a table."""
    t = F.col(time_column)
    return current.groupBy("subject_id").agg(
        F.count("*").alias("row_count"), F.min(t).alias("first_ms"), F.max(t).alias("last_ms"),
        F.count_distinct(event_day(t)).alias("days")).select(
        F.lit(table_name).alias("table_name"), "subject_id", "row_count", "first_ms", "last_ms",
        "days")


# Plausible ranges of sensor readings; values outside are glitches (for
# example 0, 255 or 300 bpm, or 65535 steps in one record).
PLAUSIBLE_BPM = (20, 250)
PLAUSIBLE_STEPS_PER_RECORD = (0, 50_000)


def glitch_counts(current: DataFrame, table_name: str, value_column: str,
                  plausible: tuple[int, int]) -> DataFrame:
    """Per person: rows with a value, and those outside the plausible range."""
    v = F.col(value_column)
    lo, hi = plausible
    return current.groupBy("subject_id").agg(
        F.count(v).alias("readings"),
        F.count_if((v < lo) | (v > hi)).alias("glitch_readings")).select(
        F.lit(table_name).alias("table_name"), "subject_id", "readings", "glitch_readings")


def records_after_snapshot(current: DataFrame, table_name: str, time_column: str) -> DataFrame:
    """Per person: rows with a time, those timed after their export's snapshot
    (device clock ahead), and how far ahead the furthest one is."""
    t, snap = F.col(time_column), F.col("snapshot_ms")
    ahead = F.when(t > snap, t - snap)
    return current.groupBy("subject_id").agg(
        F.count(t).alias("timed_rows"), F.count(ahead).alias("rows_after_snapshot"),
        F.max(ahead).alias("max_ahead_ms")).select(
        F.lit(table_name).alias("table_name"), "subject_id", "timed_rows",
        "rows_after_snapshot", "max_ahead_ms")


def zone_offset_changes(records: DataFrame) -> DataFrame:
    """Records at which a person's ``start_zone_offset`` differs from the one
    before, in ``(start_time, row_id)`` order: travel or daylight-saving shifts.

    Changes inside a day come from a window over each person's day; changes
    across days compare each day's first offset with the previous day's last,
    a window over one small row per person and day.  No window spans all of a
    person's records.
    """
    recs = (records.filter(F.col("start_time").isNotNull() & F.col("start_zone_offset").isNotNull())
            .select("subject_id", "row_id", "start_time", "start_zone_offset",
                    event_day("start_time").alias("day")))
    in_day = Window.partitionBy("subject_id", "day").orderBy("start_time", "row_id")
    o = F.col("start_zone_offset")
    marked = recs.select("*", F.lag(o).over(in_day).alias("_prev"),
                         F.row_number().over(in_day).alias("_n"))
    within = marked.filter(F.col("_prev").isNotNull() & (F.col("_prev") != o)).select(
        "subject_id", F.col("start_time").alias("change_time"),
        F.col("_prev").alias("offset_before"), o.alias("offset_after"))
    firsts = marked.filter(F.col("_n") == 1).select(
        "subject_id", "day", F.col("start_time").alias("first_time"),
        o.alias("first_offset"))
    last_in_day = Window.partitionBy("subject_id", "day").orderBy(
        F.col("start_time").desc(), F.col("row_id").desc())
    lasts = recs.select("*", F.row_number().over(last_in_day).alias("_r")).filter(
        F.col("_r") == 1).select(
        "subject_id", "day", o.alias("last_offset"))
    days = firsts.join(lasts, ["subject_id", "day"])
    across = Window.partitionBy("subject_id").orderBy("day")
    days = days.withColumn("_prev_last", F.lag("last_offset").over(across))
    between = days.filter(F.col("_prev_last").isNotNull()
                          & (F.col("_prev_last") != F.col("first_offset"))).select(
        "subject_id", F.col("first_time").alias("change_time"),
        F.col("_prev_last").alias("offset_before"), F.col("first_offset").alias("offset_after"))
    return within.unionByName(between)
