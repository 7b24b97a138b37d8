"""Loading the archives that upload notices announce or that are due for a retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.operators import notices, storage
from vitalframe.plans.ingest import ExportIngest
from vitalframe.session import new_work_dir
from vitalframe.sources.archives import ARCHIVE_SUFFIX
from vitalframe.sources.tables import read_table
from vitalframe.store import new_version, read_if_present

ATTEMPTS = ("path string, notified boolean, failures long, state string, tables_loaded long, error string, "
            "at timestamp, version string")


def load_attempts(ingest: ExportIngest, log: DataFrame) -> DataFrame:
    """Load attempts of the storage log and of earlier queue runs under the same root."""
    attempts = log.select("path", "action", "at", "log_id", "error")
    reader = ingest.spark.read.option("recursiveFileLookup", "true").schema(ATTEMPTS)
    earlier = read_if_present(reader, f"{ingest.root}/attempts")
    if earlier is None:
        return attempts
    action = F.when(F.col("state") == "done", "load_ok").otherwise("load_failed")
    return attempts.unionByName(earlier.select("path", action.alias("action"), "at",
                                               F.lit(None).cast("long").alias("log_id"), "error"))


def accepted_names(requests: DataFrame) -> DataFrame:
    """``path`` of the objects that upload notices announce."""
    return notices.process_upload_notices(requests).where("outcome = 'accepted'").select(F.col("name").alias("path"))


def awaiting_load(attempts: DataFrame, announced: DataFrame, max_attempts: int = storage.MAX_ATTEMPTS) -> DataFrame:
    """``(path, notified, failures)`` of every archive to load now.

    These are archives whose every attempt failed, but not too often, and ``announced``
    ones (``path``) without an attempt.  Repeated announcements count once.
    """
    named = announced.distinct().withColumn("notified", F.lit(True))
    both = storage.dead_letter_states(attempts, max_attempts).join(named, "path", "full")
    return (both.where(F.col("path").endswith(ARCHIVE_SUFFIX) & (F.coalesce("state", F.lit("retry")) == "retry"))
            .select("path", F.coalesce("notified", F.lit(False)).alias("notified"),
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))


def load_queue(ingest: ExportIngest, requests: DataFrame, log: DataFrame, archives: DataFrame,
               max_attempts: int = storage.MAX_ATTEMPTS) -> DataFrame:
    """Load every archive that awaits it and report what became of each."""
    queued = awaiting_load(load_attempts(ingest, log), accepted_names(requests), max_attempts)
    return load_archives(ingest, queued, log, archives, new_version(), max_attempts)


def load_archives(ingest: ExportIngest, queued: DataFrame, log: DataFrame, archives: DataFrame, version: str,
                  max_attempts: int = storage.MAX_ATTEMPTS) -> DataFrame:
    """Load the ``queued`` archives (see :func:`awaiting_load`) and report what became of each.

    The report is kept under the ingest root as ``version``, where the next run counts
    it as an attempt.  A run that dies before that is repeated whole, which changes
    nothing that it had published.  Archives that failed too often go to the published
    table ``quarantine``.
    """
    spark = ingest.spark
    # Written first: its measured size lets Spark pick archives without shuffling their bytes.
    queue_path = f"{ingest.root}/queue/{version}"
    queued.write.mode("overwrite").parquet(queue_path)
    queue = spark.read.schema(queued.schema).parquet(queue_path)

    manifest = ingest.run(archives.join(queue.select("path"), "path", "left_semi"))
    loads = manifest.groupBy("path").agg(F.count_if(F.col("status") == "loaded").alias("_tables"),
                                         F.bool_or(F.col("status") == "error").alias("_failed"),
                                         F.max("error").alias("_error"))
    failed = F.coalesce("_failed", F.lit(True))
    failures = F.col("failures") + failed.cast("long")
    state = F.when(~failed, "done").when(failures >= max_attempts, "dead").otherwise("retry")
    report = queue.join(loads, "path", "left").select(
        "path", "notified", failures.alias("failures"), state.alias("state"),
        F.when(~failed, F.col("_tables")).alias("tables_loaded"),
        F.when(failed, F.coalesce("_error", F.lit("no archive has landed at this path"))).alias("error"),
        F.current_timestamp().alias("at"), F.lit(version).alias("version"))
    report_path = f"{ingest.root}/attempts/{version}"
    report.write.mode("overwrite").parquet(report_path)

    states = storage.dead_letter_states(load_attempts(ingest, log), max_attempts)
    ingest.store.publish({"quarantine": states.where("state = 'dead'")})
    return spark.read.schema(ATTEMPTS).parquet(report_path).drop("at", "version")


def ingest_queued_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load announced archives and those due for a retry into a fresh store."""
    requests, log, archives = (read_table(spark, data_dir, n) for n in ("push_requests", "object_log", "export_archives"))
    return load_queue(ExportIngest(spark, new_work_dir(spark, "queue")), requests, log, archives)
