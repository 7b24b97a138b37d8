"""Export ingestion as a stream of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.operators.storage import MAX_ATTEMPTS
from vitalframe.plans.ingest import ExportIngest
from vitalframe.session import shared_root
from vitalframe.streaming.common import run_to_end


def retry_candidates(ingest: ExportIngest, landed: DataFrame, max_attempts: int = MAX_ATTEMPTS
                     ) -> DataFrame | None:
    """Landed archives whose every attempt so far failed, fewer than
    ``max_attempts`` times.  None if there are none, which takes no look at the
    archives' bytes."""
    manifests = ingest._manifests()
    if manifests is None:
        return None
    attempts = manifests.groupBy("path").agg(
        F.count_distinct("version").alias("attempts"),
        F.bool_and(F.col("status") == "error").alias("all_failed"))
    retry = attempts.filter(F.col("all_failed") & (F.col("attempts") < max_attempts)).select("path").checkpoint()
    if landed.select("path").join(retry, "path", "left_semi").isEmpty():
        return None
    return landed.join(retry, "path", "left_semi")


def ingest_stream(archives: DataFrame, root: str, landed: DataFrame | None = None,
                  max_attempts: int = MAX_ATTEMPTS) -> ExportIngest:
    """Ingest archives as they land, one :class:`ExportIngest` run per micro-batch.

    ``landed`` (a batch view of all landed archives) lets archives that failed in
    earlier runs be offered again, once at the start of each run and also without new
    files, until they have failed ``max_attempts`` times.
    The manifest of :meth:`ExportIngest.manifest` keeps each archive's newest
    attempt, so restarts neither drop nor repeat manifest rows.  Every run takes
    the next version of ``root``, also when a batch is replayed, so streams and
    batch runs may take turns on one root.
    """
    spark = archives.sparkSession
    ingest = ExportIngest(spark, root)

    shared_root(spark)
    retry = retry_candidates(ingest, landed, max_attempts) if landed is not None else None
    if retry is not None:
        ingest.run(retry)
    run_to_end(archives.writeStream.foreachBatch(lambda batch, _: ingest.run(batch)), f"{root}/_checkpoints/ingest")
    return ingest


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return ExportIngest(spark, root).manifest()
