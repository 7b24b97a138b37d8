"""Publishing each person's current export rows as versioned tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import ACTIVE_CALORIES, STAGED_TABLES, TOTAL_CALORIES
from vitalframe.operators.snapshots import current_rows, replace_snapshot
from vitalframe.session import new_work_dir
from vitalframe.sources.tables import read_table
from vitalframe.store import VersionedStore, new_version

# Cut-off that splits step records into an already-published part and newly
# arrived exports, for the merge job.
UPSERT_CUTOFF_MS = 1_773_792_000_000


def published_rows(staged: DataFrame, name: str) -> dict[str, DataFrame]:
    """The published table(s) of one staged table: current rows, duplicates once.

    calorie_records becomes its two export tables; active calories stored
    under ``energy`` are published as ``active_calories_burned``.
    """
    if not STAGED_TABLES[name].partition_columns:
        return {name: current_rows(staged)}
    cur = current_rows(staged, ("subject_id", "source_table"))
    ids = ["subject_id", "snapshot_ms", "row_id", "start_time", "end_time"]
    total = cur.filter(F.col("source_table") == TOTAL_CALORIES).select(*ids, "energy")
    active = cur.filter(F.col("source_table") == ACTIVE_CALORIES).select(
        *ids, F.coalesce("active_calories_burned", "energy").alias("active_calories_burned"))
    return {TOTAL_CALORIES: total, ACTIVE_CALORIES: active}


def publish_summary(store: VersionedStore, tables) -> DataFrame:
    """Per published table and person: the export chosen and its row count,
    read back from what was written."""
    parts = [store.read(t).groupBy("subject_id").agg(
        F.max("snapshot_ms").alias("snapshot_ms"), F.count("*").alias("row_count"))
        .select(F.lit(t).alias("table_name"), "subject_id", "snapshot_ms", "row_count")
        for t in tables]
    return reduce(DataFrame.unionByName, parts)


def publish_current_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every staged table's current rows and report what was chosen.

    All nine tables are written as one new version, sorted by person and time
    within files, then switched in the catalog together.
    """
    store = VersionedStore(spark, new_work_dir(spark, "publish"))
    tables = {}
    for name in STAGED_TABLES:
        tables.update(published_rows(read_table(spark, data_dir, name), name))
    version = new_version()
    sort_by = {t: ("subject_id", STAGED_TABLES.get(t, STAGED_TABLES["calorie_records"]).time_column)
               for t in tables}
    paths = store.write_many(tables, version, sort_by)
    store.commit(paths, version)
    return publish_summary(store, tables)


def upsert_incoming_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly arrived step exports into the published step records.

    Rows of exports taken before the cut-off form the published table; later
    exports arrive as a batch.  Each arriving person's rows are replaced
    wholesale by their newest incoming export, which is written as a new
    version before readers are switched to it.
    """
    steps = read_table(spark, data_dir, "step_records")
    store = VersionedStore(spark, new_work_dir(spark, "upsert"))
    before = current_rows(steps.filter(F.col("snapshot_ms") < UPSERT_CUTOFF_MS))
    # Not committed: readers only ever see the merged version.
    published = spark.read.parquet(store.write("step_records", before, new_version()))
    incoming = current_rows(steps.filter(F.col("snapshot_ms") >= UPSERT_CUTOFF_MS))
    merged = replace_snapshot(published, incoming)
    store.publish({"step_records": merged})
    return store.read("step_records").select("subject_id", "snapshot_ms", "row_id",
                                             "start_time", "end_time", "count")
