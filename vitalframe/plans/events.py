"""Jobs over the push log and the storage audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.operators import notices, storage
from vitalframe.plans.quality import AS_OF_MS
from vitalframe.session import new_work_dir
from vitalframe.sources.tables import read_table
from vitalframe.store import VersionedStore


def triage_drive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each file-change notice means the person's export must be fetched."""
    return notices.triage_drive_changes(read_table(spark, data_dir, "push_requests"))


def process_upload_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and decode each upload notice; ``accepted`` objects go to ingestion."""
    return notices.process_upload_notices(read_table(spark, data_dir, "push_requests"))


def list_expired_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored objects past their zone's retention age (nothing is deleted)."""
    return storage.expired_objects(read_table(spark, data_dir, "object_log"), AS_OF_MS)


def route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archive's load attempts as done, dead or retry.

    Dead paths are written to a ``quarantine`` table and retry paths to an
    ``ingest_retry`` table, both published in a fresh store under the shared
    folder, for the next ingest run to pick up.
    """
    states = storage.dead_letter_states(read_table(spark, data_dir, "object_log"))
    store = VersionedStore(spark, new_work_dir(spark, "dead-letters"))
    store.publish({
        "quarantine": states.filter(F.col("state") == "dead"),
        "ingest_retry": states.filter(F.col("state") == "retry").select("path", "failures"),
    })
    return states


def reconcile_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed archives against the storage log."""
    return storage.reconcile_archives(read_table(spark, data_dir, "export_archives"),
                                      read_table(spark, data_dir, "object_log"))
