"""Alerts on people whose step data turns stale.

The state of each person is the newest record of each of their exports.  A timer is
set for the moment that record becomes too old, so an alert is raised when its time
comes, whether or not anything arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitalframe.operators.freshness import THRESHOLD_HOURS
from vitalframe.store import VersionedStore
from vitalframe.streaming.common import batch_version

ALERTS = "subject_id long, stale_from long, latest_record long, recovered_at long"
STATE = "snapshots array<long>, latest array<long>"
BUCKET, BUCKETS = "_bucket", 64


def stale_periods(exports: dict[int, int], now: int, max_age: int) -> tuple[list[tuple], int | None]:
    """``(stale_from, latest_record, recovered_at)`` of a person's stale periods until ``now``.

    ``exports`` maps the time of each export to its newest record.  The second
    result is when the next period starts if nothing arrives; None while stale.
    """
    periods, due = [], None
    for taken, latest in sorted(exports.items()):
        if due is not None and due < taken:
            periods.append([due, previous, None])
            due = None
        stale = taken - latest >= max_age
        if not stale:
            if due is None and periods:
                periods[-1][2] = taken
            due = latest + max_age
        elif due is not None or not periods:
            # What was in force until now was fresh, or there was nothing.
            periods.append([taken, latest, None])
            due = None
        previous = latest
    if due is not None and due <= now:
        periods.append([due, previous, None])
        due = None
    return [tuple(p) for p in periods], due


def _newest_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per export and input batch, so that a very active person sends few rows."""
    for batch in batches:
        groups = pa.table(batch).group_by(["subject_id", "snapshot_ms"]).aggregate([("start_time", "max")])
        yield from groups.rename_columns(["subject_id", "snapshot_ms", "latest"]).to_batches()


def stale_alerts_stream(steps: DataFrame, root: str, threshold_hours: int = THRESHOLD_HOURS,
                        clock_ms: int | None = None, every: str | None = None) -> StreamingQuery:
    """Keep the table of stale periods under ``root`` up to date; returns the running query.

    By default the stream ends when its input is drained.  With ``every`` (such as
    ``"1 minute"``) it keeps running, and timers fire at that pace.  ``clock_ms`` pins
    the present for a look at the past; exports after it are left out.

    New alerts are also appended to ``<root>/raised``, each once: the table of the
    batch before tells which are new, and a replayed batch rewrites its own folder.
    A late export may correct earlier periods; repeated rows change nothing.
    """
    spark = steps.sparkSession
    store = VersionedStore(spark, f"{root}/tables")
    max_age = threshold_hours * 3_600_000
    rows = steps.where("start_time IS NOT NULL").select("subject_id", "snapshot_ms", "start_time")
    if clock_ms is not None:
        rows = rows.where(F.col("snapshot_ms") <= clock_ms)
    # After a restart, Spark runs no batch before it has input, so timers would wait for somebody's
    # rows.  This source always has some; none of them get any further.
    ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
             .where("value < 0").selectExpr("value AS subject_id", "value AS snapshot_ms", "value AS start_time"))
    exports = rows.unionByName(ticks).mapInArrow(_newest_records, "subject_id long, snapshot_ms long, latest long")

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = dict(zip(*state.get)) if state.exists else {}
        if not state.hasTimedOut:
            for frame in frames:
                for taken, latest in zip(frame["snapshot_ms"].tolist(), frame["latest"].tolist()):
                    known[taken] = max(latest, known.get(taken, latest))
            state.update((list(known), list(known.values())))
        now = state.getCurrentProcessingTimeMs() if clock_ms is None else clock_ms
        periods, due = stale_periods(known, now, max_age)
        if due is not None and clock_ms is None:
            state.setTimeoutDuration(max(1, due - now))
        # A row without a start stands for "no stale period".
        yield pd.DataFrame([(key[0], *p) for p in periods or [(None, None, None)]],
                           columns=["subject_id", "stale_from", "latest_record", "recovered_at"]).astype("Int64")

    periods = exports.groupBy("subject_id").applyInPandasWithState(
        follow, ALERTS, STATE, "update", GroupStateTimeout.ProcessingTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        # Written before it is used several times: computing it again would run the state again.
        path = f"{root}/changed/{version}"
        batch.withColumn(BUCKET, F.pmod(F.xxhash64("subject_id"), F.lit(BUCKETS)).cast("int")).write.mode("overwrite").parquet(path)
        changed = spark.read.schema(f"{ALERTS}, {BUCKET} int").parquet(path)
        touched = [r[0] for r in changed.select(BUCKET).distinct().collect()]
        if not touched:
            return
        before = store.bucket_paths("stale_periods", version)
        old_paths = [before[b] for b in touched if b in before]
        old = (spark.read.schema(changed.schema).parquet(*old_paths) if old_paths
               else spark.createDataFrame([], changed.schema)).withColumn(BUCKET, F.pmod(F.xxhash64("subject_id"), F.lit(BUCKETS)).cast("int"))
        new = changed.where("stale_from IS NOT NULL")
        (new.join(old, ["subject_id", "stale_from"], "left_anti").drop(BUCKET)
         .write.mode("overwrite").parquet(f"{root}/raised/batch={version}"))
        merged = old.join(changed.select("subject_id"), "subject_id", "left_anti").unionByName(new)
        # Buckets whose last period was corrected away have no folder of their own.
        kept = [r[0] for r in merged.select(BUCKET).distinct().collect()]
        paths = store.write_buckets("stale_periods", merged, version, BUCKET, buckets=kept)
        empty = f"{root}/none/{version}"
        if len(kept) < len(touched):
            spark.createDataFrame([], ALERTS).write.mode("overwrite").parquet(empty)
        paths |= {f"stale_periods/bucket={b:05d}": empty for b in touched if b not in kept}
        store.commit(paths, version, register=False)

    writer = (periods.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{root}/_checkpoints/alerts"))
    if every is not None:
        return writer.trigger(processingTime=every).start()
    # Batches that only look after timers would never end.
    idle = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(idle)
    spark.conf.set(idle, "false")
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(idle, before)
    return query


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All stale periods so far, by person and start."""
    paths = list(VersionedStore(spark, f"{root}/tables").bucket_paths("stale_periods").values())
    return spark.read.schema(ALERTS).parquet(*paths) if paths else spark.createDataFrame([], ALERTS)
