"""Daily step totals kept current as exports stream in.

State lives in two tables, ``current_steps`` (each person's current rows) and
``daily_steps``, both split into hash buckets of the person.  Every bucket is
versioned on its own: a micro-batch reads and rewrites only the buckets that
hold people in that batch, and one commit-log file switches all of them at
once.  So the work per batch grows with the people who arrived, not with
everything seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.operators.daily import daily_steps
from vitalframe.operators.snapshots import current_rows
from vitalframe.store import VersionedStore
from vitalframe.streaming.common import batch_version, run_to_end

STATE_BUCKETS = 64
BUCKET = "_bucket"


def update_current(previous: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new current rows, people whose rows may have changed).

    Only people present in ``batch`` are recomputed: their previous current
    rows and their new rows together decide the newest export, which replaces
    all of their earlier rows.  An older or repeated export changes nothing.
    """
    touched = batch.select("subject_id").distinct()
    mine = previous.join(touched, "subject_id", "left_semi").unionByName(batch)
    others = previous.join(touched, "subject_id", "left_anti")
    return others.unionByName(current_rows(mine)), touched


def _bucket_of(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))


def _read_buckets(spark: SparkSession, paths: list[str], like: DataFrame) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(*paths)


def daily_steps_stream(steps: DataFrame, root: str, buckets: int = STATE_BUCKETS) -> None:
    """Maintain ``current_steps`` and ``daily_steps`` under ``root`` from a stream.

    Rows of one export may arrive over several batches, exports of a person in
    any order, and a redelivered export again; each batch writes new versions
    of the buckets it touches, named by its id and computed from the versions
    before it, so a replay after a failure gives the same tables and nothing is
    counted twice.
    """
    spark = steps.sparkSession
    store = VersionedStore(spark, f"{root}/tables")

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        rows = batch.withColumn(BUCKET, _bucket_of("subject_id", buckets))
        touched_buckets = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())
        if not touched_buckets:
            return
        prev = store.bucket_paths("current_steps", version)
        prev_daily = store.bucket_paths("daily_steps", version)
        old = _read_buckets(spark, [prev[b] for b in touched_buckets if b in prev], batch)
        current, touched = update_current(old, batch)
        current = current.withColumn(BUCKET, _bucket_of("subject_id", buckets))
        paths = store.write_buckets("current_steps", current, version, BUCKET,
                                    buckets=touched_buckets)
        written = spark.read.parquet(f"{store.root}/current_steps/v={version}")
        fresh = daily_steps(written.join(touched, "subject_id", "left_semi"))
        daily_like = fresh
        old_daily = _read_buckets(spark, [prev_daily[b] for b in touched_buckets if b in prev_daily],
                                  daily_like)
        daily = (old_daily.join(touched, "subject_id", "left_anti").unionByName(fresh)
                 .withColumn(BUCKET, _bucket_of("subject_id", buckets)))
        paths.update(store.write_buckets("daily_steps", daily, version, BUCKET,
                                         buckets=touched_buckets))
        store.commit(paths, version, register=False)

    run_to_end(steps.writeStream.foreachBatch(write), f"{root}/_checkpoints/steps")


def read_daily_steps(spark: SparkSession, root: str) -> DataFrame:
    """The current daily totals: the newest version of every bucket."""
    store = VersionedStore(spark, f"{root}/tables")
    paths = list(store.bucket_paths("daily_steps").values())
    schema = "subject_id long, day date, steps long"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
