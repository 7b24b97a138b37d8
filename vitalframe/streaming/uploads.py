"""Loading uploaded exports as their notices come in.

Two streams share a queue.  The first decodes notices and commits the objects it sees
for the first time (:func:`vitalframe.streaming.notices.upload_notices_stream`).  The
second, here, follows the commits of that queue with offsets of its own and
loads what each of them names.  Either can stop at any point without the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.operators.storage import MAX_ATTEMPTS
from vitalframe.plans import queue
from vitalframe.plans.ingest import ExportIngest
from vitalframe.sources.tables import ANY_AGE
from vitalframe.store import COMMIT_SCHEMA, new_version, read_if_present
from vitalframe.streaming.common import run_to_end


def load_uploads(uploads_root: str, ingest: ExportIngest, archives: DataFrame, log: DataFrame,
                 max_attempts: int = MAX_ATTEMPTS) -> None:
    """Load the archives that committed notices name, until the queue is drained.

    ``uploads_root`` is the root of the notices' stream, ``archives`` has the landed
    files and ``log`` the storage log with earlier attempts.  Each run first loads what
    is due for a retry, also without new notices: archives that were broken or had not
    landed yet.  A commit's report is written when its loads are done.  If
    the stream stops between the two and sees that commit again, it is skipped, so
    every accepted object is loaded once.
    """
    spark = ingest.spark
    nothing = spark.createDataFrame([], "path string")
    due = queue.awaiting_load(queue.load_attempts(ingest, log), nothing, max_attempts)
    if not due.isEmpty():
        queue.load_archives(ingest, due, log, archives, new_version(), max_attempts)

    def load(commits: DataFrame, _: int) -> None:
        # One row per micro-batch of the other stream.
        for commit in commits.select("version", "path").distinct().orderBy("version").collect():
            version = f"notices-{commit.version}"
            if read_if_present(spark.read.schema(queue.ATTEMPTS), f"{ingest.root}/attempts/{version}") is not None:
                continue
            named = spark.read.parquet(commit.path).select(F.col("name").alias("path"))
            queued = queue.awaiting_load(queue.load_attempts(ingest, log), named, max_attempts).where("notified")
            queue.load_archives(ingest, queued, log, archives, version, max_attempts)

    commits = (spark.readStream.schema(COMMIT_SCHEMA).option("maxFileAge", ANY_AGE).parquet(f"{uploads_root}/tables/_commits")
               .where("table_name = 'ingest_queue'"))
    run_to_end(commits.writeStream.foreachBatch(load), f"{ingest.root}/_checkpoints/uploads")


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """What became of each archive that was loaded or tried under ``root``: its newest report."""
    reports = spark.read.option("recursiveFileLookup", "true").schema(queue.ATTEMPTS).parquet(f"{root}/attempts")
    newest = F.max_by(F.struct(*[c for c in reports.columns if c != "path"]), "at")
    return reports.groupBy("path").agg(newest.alias("r")).select("path", "r.*").drop("at", "version")
