"""Streaming triage of push notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.operators import notices
from vitalframe.store import VersionedStore
from vitalframe.streaming.common import batch_version, run_to_end


def drive_changes_stream(requests: DataFrame, root: str) -> None:
    """Triage file-change notices as they arrive; run until input is drained.

    Each micro-batch writes its verdicts to ``<root>/triage/batch=<id>`` and its
    ``process`` rows to ``<root>/fetch_queue/batch=<id>`` (the hand-off to the
    export fetch).  A replayed batch overwrites its own folders, so every
    request appears exactly once across stops and restarts.
    """
    triaged = notices.triage_drive_changes(requests)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        batch.write.mode("overwrite").parquet(f"{root}/triage/batch={version}")
        (batch.filter(F.col("action") == "process").select("request_id")
         .write.mode("overwrite").parquet(f"{root}/fetch_queue/batch={version}"))

    run_to_end(triaged.writeStream.foreachBatch(write), f"{root}/_checkpoints/triage")


def read_triage(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/triage").drop("batch")


OBJECT_BUCKETS = 16
OBJECT_BUCKET = "_bucket"


def upload_notices_stream(requests: DataFrame, root: str, buckets: int = OBJECT_BUCKETS) -> None:
    """Decode upload notices as they arrive and keep one row per accepted object.

    The per-object aggregate (deliveries, first delivery) lives in the state
    store, one small row per object, and each micro-batch emits only the
    objects it changed (update mode).  Those rows are merged into ``objects``,
    which is split into hash buckets of the object so that a batch rewrites
    only the buckets it touches; objects seen for the first time are appended
    to ``ingest_queue``, so each object is handed to ingestion once however
    often it is redelivered.  :func:`vitalframe.streaming.uploads.load_uploads`
    follows that queue.
    """
    spark = requests.sparkSession
    store = VersionedStore(spark, f"{root}/tables")
    uploads = requests.filter(F.col("endpoint") == notices.UPLOAD_ENDPOINT)
    objects = notices.accepted_objects(notices.with_decoded_notice(uploads.select("request_id", "received_at", "body")))
    key = ["bucket", "name"]

    def bucket_of():
        return F.pmod(F.xxhash64("bucket", "name"), F.lit(buckets))

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        rows = batch.withColumn(OBJECT_BUCKET, bucket_of())
        touched = [r[0] for r in rows.select(OBJECT_BUCKET).distinct().collect()]
        if not touched:
            return
        before = store.bucket_paths("objects", version)
        old_paths = [before[b] for b in touched if b in before]
        old = (spark.read.schema(batch.schema).parquet(*old_paths) if old_paths
               else spark.createDataFrame([], batch.schema))
        new = batch.join(old.select(*key), key, "left_anti")
        merged = (old.join(batch.select(*key), key, "left_anti").unionByName(batch)
                  .withColumn(OBJECT_BUCKET, bucket_of()))
        paths = store.write_buckets("objects", merged, version, OBJECT_BUCKET, buckets=touched)
        paths["ingest_queue"] = store.write(
            "ingest_queue", new.select("bucket", "name", "first_request_id"), version)
        store.commit(paths, version, register=False)

    run_to_end(objects.writeStream.outputMode("update").foreachBatch(write),
               f"{root}/_checkpoints/uploads")


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    return VersionedStore(spark, f"{root}/tables").read("objects")


def read_ingest_queue(spark: SparkSession, root: str) -> DataFrame:
    """Every object handed to ingestion, across all batches."""
    return spark.read.parquet(f"{root}/tables/ingest_queue").drop("v")
