"""Boundary cases on rows built by the test (all values are made up)."""

import datetime as dt
import json

from vitalframe.operators import assistant as qa
from vitalframe.operators import freshness, joins, storage

AS_OF = 1_775_001_600_000
HOUR = 3_600_000


def test_freshness_boundaries(spark):
    steps = spark.createDataFrame(
        [(1, 10, AS_OF - 72 * HOUR + 1), (2, 10, AS_OF - 72 * HOUR), (3, 10, AS_OF + HOUR),
         (4, 5, AS_OF), (4, 10, AS_OF - 100 * HOUR), (6, 10, None)],
        "subject_id long, snapshot_ms long, start_time long")
    subjects = spark.createDataFrame([(i,) for i in range(1, 7)], "subject_id long")
    got = {r["subject_id"]: (r["status"], r["age_hours"], r["threshold_hours"]) for r in
           freshness.freshness(freshness.latest_step_time(steps), subjects, AS_OF).collect()}
    assert got[1] == ("fresh", 72.0, 72)
    assert got[2] == ("stale", 72.0, 72)
    assert got[3] == ("fresh", -1.0, 72)
    # Only the newest export counts, even when an older one has later records.
    assert got[4] == ("stale", 100.0, 72)
    assert got[5] == ("empty", None, 72)
    assert got[6] == ("empty", None, 72)


def test_dead_letter_thresholds(spark):
    t = dt.datetime(2026, 3, 1)
    rows = []
    log_id = 0
    for path, actions in [("a.zip", ["load_failed"] * 4), ("b.zip", ["load_failed"] * 5),
                          ("c.zip", ["load_failed", "load_ok"]), ("d.zip", ["created"])]:
        for i, action in enumerate(actions):
            log_id += 1
            error = f"boom {i}" if action == "load_failed" else None
            rows.append((log_id, path, "raw", action, t + dt.timedelta(minutes=i), None, error))
    log = spark.createDataFrame(rows, "log_id long, path string, zone string, action string, "
                                      "at timestamp, size_bytes long, error string")
    got = {r["path"]: (r["state"], r["failures"], r["last_error"]) for r in
           storage.dead_letter_states(log).collect()}
    assert got == {"a.zip": ("retry", 4, "boom 3"), "b.zip": ("dead", 5, "boom 4"),
                   "c.zip": ("done", 1, "boom 0")}


def test_pack_sizes(spark):
    rows = [(7, i, i, i + 1, 10) for i in range(50)] + [(8, i, i, i + 1, 10) for i in range(51)]
    steps = spark.createDataFrame(rows, "subject_id long, row_id long, start_time long, "
                                        "end_time long, count long")
    jobs = spark.createDataFrame([(6, "SELECT row_id FROM steps_record_table ORDER BY row_id"),
                                  (7, "SELECT row_id FROM steps_record_table ORDER BY row_id"),
                                  (8, "SELECT row_id FROM steps_record_table ORDER BY row_id")],
                                 "subject_id long, sql string")
    packed = {r["subject_id"]: (r["row_count"], json.loads(r["rows_json"])) for r in
              qa.run_and_pack(spark, jobs, lambda s: {"steps_record_table": s.createDataFrame(
                  rows, steps.schema)}).collect()}
    assert packed[6] == (0, [])
    assert packed[7][0] == 50 and [r["row_id"] for r in packed[7][1]] == list(range(50))
    assert packed[8][0] == 51 and [r["row_id"] for r in packed[8][1]] == list(range(50))


def test_people_sharing_row_ids_never_match(spark):
    records = spark.createDataFrame([(1, 5, 100, 200, 0), (2, 5, 300, 400, 3600)],
                                    "subject_id long, row_id long, start_time long, "
                                    "end_time long, start_zone_offset long")
    samples = spark.createDataFrame([(1, 5, 60, 150), (2, 5, 70, 350), (2, 9, 80, 360)],
                                    "subject_id long, parent_key long, beats_per_minute long, "
                                    "epoch_millis long")
    got = sorted(tuple(r) for r in joins.heart_rate_samples_joined(records, samples).collect())
    assert got == [(1, 5, 100, 200, 0, 60, 150), (2, 5, 300, 400, 3600, 70, 350)]


def test_workout_bounds_midnight_and_overlaps(spark):
    day = 86_400_000
    sessions = spark.createDataFrame(
        [(1, 1, day - 1000, day + 1000, 3), (1, 2, day - 500, day + 500, 3), (2, 1, 0, 10, 1)],
        "subject_id long, row_id long, start_time long, end_time long, exercise_type long")
    samples = spark.createDataFrame(
        [(1, day - 1000, 90), (1, day + 1000, 91), (1, day, 92), (1, day + 2000, 93), (2, 5, 94)],
        "subject_id long, epoch_millis long, beats_per_minute long")
    got = sorted((r["subject_id"], r["row_id"], r["epoch_millis"]) for r in
                 joins.workout_samples(samples, sessions).collect())
    assert got == [(1, 1, day - 1000), (1, 1, day), (1, 1, day + 1000), (1, 2, day), (2, 1, 5)]
    pairs = [tuple(r) for r in joins.overlapping_workouts(sessions).collect()]
    assert pairs == [(1, 1, 2, 1000, True)]
