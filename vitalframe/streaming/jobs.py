"""Streaming jobs over a data folder, run until the available input is drained.

Each job streams one table of ``data_dir`` (new files matching the table's
name are new input), keeps its checkpoint and outputs in a fresh folder under
the shared root, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalframe.plans.ingest import ExportIngest
from vitalframe.plans.quality import AS_OF_MS
from vitalframe.session import new_work_dir
from vitalframe.sources.archives import landed_archives
from vitalframe.sources.tables import read_table, stream_table
from vitalframe.streaming import alerts, ingest, notices, steps, uploads


def stream_daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily step totals kept current as step records stream in."""
    root = new_work_dir(spark, "stream-steps")
    steps.daily_steps_stream(stream_table(spark, data_dir, "step_records"), root)
    return steps.read_daily_steps(spark, root)


def stream_drive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-change notices triaged as they stream in."""
    root = new_work_dir(spark, "stream-drive")
    notices.drive_changes_stream(stream_table(spark, data_dir, "push_requests"), root)
    return notices.read_triage(spark, root)


def stream_upload_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted uploaded objects with their delivery counts, from a stream of notices."""
    root = new_work_dir(spark, "stream-uploads")
    notices.upload_notices_stream(stream_table(spark, data_dir, "push_requests"), root)
    return notices.read_objects(spark, root)


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load manifest of archives ingested as they stream in."""
    root = new_work_dir(spark, "stream-ingest")
    archives = stream_table(spark, data_dir, "export_archives")
    landed = landed_archives(read_table(spark, data_dir, "export_archives")).drop(
        "subject_id", "snapshot_ms")
    ingest.ingest_stream(archives, root, landed=landed)
    return ingest.read_manifest(spark, root)


def stream_uploaded_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each export that notices announce: decoded and loaded as they stream in."""
    notices_root, ingest_root = new_work_dir(spark, "stream-uploads"), new_work_dir(spark, "stream-loads")
    notices.upload_notices_stream(stream_table(spark, data_dir, "push_requests"), notices_root)
    uploads.load_uploads(notices_root, ExportIngest(spark, ingest_root), read_table(spark, data_dir, "export_archives"),
                         read_table(spark, data_dir, "object_log"))
    return uploads.read_reports(spark, ingest_root)


def stream_stale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a person had no recent step data, from a stream of step records."""
    root = new_work_dir(spark, "stream-alerts")
    alerts.stale_alerts_stream(stream_table(spark, data_dir, "step_records"), root, clock_ms=AS_OF_MS)
    return alerts.read_alerts(spark, root)
