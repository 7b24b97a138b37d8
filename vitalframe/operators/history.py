"""Record versions: what repeated full exports say about each record over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD = ["table_name", "subject_id", "row_id", "start_time", "end_time", "value"]
HISTORY = ["table_name", "subject_id"]


def record_versions(records: DataFrame) -> DataFrame:
    """One row per unbroken run of exports that hold a record with the same values.

    ``records`` has the :data:`RECORD` columns and ``snapshot_ms``, one row per
    record and export; repeated rows count once.  ``valid_from`` is the first
    export of the run and ``valid_to`` the person's next export after it, null
    while the version is in the newest one.  A record that goes and comes back
    has two versions.

    A person's exports are few, so numbering them is cheap; the records themselves
    are compared per record, never per person.
    """
    by_time = Window.partitionBy(*HISTORY).orderBy("snapshot_ms")
    exports = records.select(*HISTORY, "snapshot_ms").distinct().select(
        "*", F.row_number().over(by_time).alias("_number"), F.lead("snapshot_ms").over(by_time).alias("_next"))
    # Within a run, export numbers rise in step with the record's own count.
    run = F.col("_number") - F.dense_rank().over(Window.partitionBy(*RECORD).orderBy("_number"))
    return (records.join(exports, [*HISTORY, "snapshot_ms"]).withColumn("_run", run)
            .groupBy(*RECORD, "_run")
            .agg(F.min("snapshot_ms").alias("valid_from"), F.max_by("_next", "_number").alias("valid_to"))
            .drop("_run"))
