"""Physical plans: filters reach the scan, no nested loops, no Python in the analytics."""

import pytest

from vitalframe.plans import analytics, quality


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_bounds_reach_the_scan(spark, sf001):
    plan = plan_text(analytics.avg_daily_steps_week(spark, sf001))
    assert "GreaterThanOrEqual(start_time,1774396800000)" in plan
    assert "LessThan(start_time,1775088000000)" in plan


@pytest.mark.parametrize("job", ["workout_heart_rate_samples", "peak_workout_heart_rate",
                                 "workout_summary", "overlapping_workouts"])
def test_interval_joins_have_no_nested_loop(spark, sf001, job):
    plan = plan_text(getattr(analytics, job)(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_reports_read_only_needed_columns(spark, sf001):
    plan = plan_text(quality.freshness_report(spark, sf001))
    assert "ReadSchema: struct<subject_id:bigint,snapshot_ms:bigint,start_time:bigint>" in plan


def test_heavy_person_is_split_when_the_newest_exports_are_not_broadcast(spark, tmp_path):
    # Made-up rows: one person has almost all of them.
    from pyspark.sql import functions as F

    from vitalframe.operators.snapshots import current_rows
    session = spark.newSession()
    for key, value in {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8",
                       "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                       "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                       "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                       "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}.items():
        session.conf.set(key, value)
    rows = session.range(200_000).select(
        F.when(F.col("id") % 20 > 0, 1).otherwise(F.col("id")).alias("subject_id"),
        F.lit(5).alias("snapshot_ms"), F.xxhash64("id").alias("row_id"))
    rows.repartition(8).write.parquet(str(tmp_path / "rows"))
    found = current_rows(session.read.parquet(str(tmp_path / "rows")))
    assert len(found.collect()) == 200_000
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_small_partitions_are_not_merged_before_copies_are_dropped(spark, sf001):
    rows = analytics.current(spark, sf001, "step_records")
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_local_week_never_sorts_all_samples_of_a_person(spark, sf001):
    plan = plan_text(analytics.local_week_profile(spark, sf001))
    assert "ShuffledHashJoin [subject_id" in plan and "_level" not in plan
