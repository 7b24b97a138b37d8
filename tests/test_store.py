"""Layout of bucketed tables."""

from pyspark.sql import functions as F

from vitalframe.store import VersionedStore


def test_heavy_person_spans_several_files_and_small_buckets_do_not(spark, tmp_path):
    # Made-up rows: one person holds nearly all of them.
    rows = spark.range(0, 400_000, 1, 8).select(
        F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(F.lit(100)).alias("subject_id"),
        F.xxhash64("id").alias("time")).withColumn("bucket", (F.col("subject_id") % 8).cast("int"))
    store = VersionedStore(spark, str(tmp_path))
    session_default = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1MB")
    try:
        paths = store.write_buckets("steps", rows, "1", "bucket", ("subject_id", "time"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", session_default)
    files = {b: list((tmp_path / "steps" / "v=1" / f"bucket={b}").glob("*.parquet")) for b in range(7)}
    assert len(paths) == 7 and len(files[4]) > 1 and len(files[1]) == 1
    assert spark.read.parquet(*paths.values()).count() == 400_000
    one = [tuple(r) for r in spark.read.parquet(str(files[4][0])).select("subject_id", "time").collect()]
    assert one == sorted(one)
