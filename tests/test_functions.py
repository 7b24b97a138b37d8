"""Column functions and small operators on rows built by the test."""

import datetime as dt

from pyspark.sql import functions as F

from vitalframe.functions import (duration_hours, event_day, iso_time, record_age_hours,
                                  sleep_stage_label)
from vitalframe.operators.conform import conform_table, daily_metric, limit_results


def test_event_day_and_iso_time(spark):
    times = [0, 86_399_999, 86_400_000, -1, 1_775_001_599_999, None]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    got = df.select(event_day("t").alias("d"), iso_time("t").alias("s")).collect()
    for t, r in zip(times, got):
        if t is None:
            assert r["d"] is None and r["s"] is None
            continue
        want = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=t)
        assert r["d"] == want.date()
        assert r["s"] == want.strftime("%Y-%m-%dT%H:%M:%S.") + f"{want.microsecond // 1000:03d}Z"


def test_duration_age_and_labels(spark):
    df = spark.createDataFrame([(0, 5_400_000, 1, 1_000_000), (10, 0, 5, 2_340_000),
                                (None, 1, None, -500_000), (1, 2, 9, 180_000)],
                               "s long, e long, code long, age long")
    rows = df.select(duration_hours("s", "e").alias("h"), sleep_stage_label("code").alias("l"),
                     record_age_hours("age").alias("a")).collect()
    assert [r["h"] for r in rows] == [1.5, -10 / 3_600_000, None, 1 / 3_600_000]
    assert [r["l"] for r in rows] == ["awake", "deep", None, "unknown"]
    assert [r["a"] for r in rows] == [0.3, 0.7, -0.1, 0.1]


def test_conform_table(spark):
    # Made-up staged rows with an extra column, text in a number column and
    # active calories stored under "energy".
    df = spark.createDataFrame([(7, 100, "1", "10", "oops", 2.5, "x")],
                               "subject_id long, snapshot_ms long, row_id string, "
                               "start_time string, end_time string, energy double, uuid string")
    out = conform_table(df, "active_calories_burned_record_table")
    assert out.columns == ["subject_id", "snapshot_ms", "row_id", "start_time", "end_time",
                           "active_calories_burned"]
    assert tuple(out.first()) == (7, 100, 1, 10, None, 2.5)
    weight = conform_table(df, "weight_record_table")
    assert weight.columns == ["subject_id", "snapshot_ms", "row_id", "time", "weight"]
    assert tuple(weight.first()) == (7, 100, 1, None, None)


def test_daily_metric_and_limit(spark):
    df = spark.createDataFrame([(1, 0, 70.0), (1, 3_600_000, 72.0), (1, 90_000_000, None),
                                (2, None, 50.0)], "subject_id long, time long, weight double")
    got = {(r["subject_id"], r["day"]): tuple(r)[2:] for r in
           daily_metric(df, "weight_record_table").collect()}
    assert got == {(1, dt.date(1970, 1, 1)): (2, 70.0, 71.0, 72.0),
                   (1, dt.date(1970, 1, 2)): (1, None, None, None)}
    top = limit_results(spark.range(500).withColumn("k", -F.col("id")), "k", 3)
    assert [r["id"] for r in top.collect()] == [499, 498, 497]
