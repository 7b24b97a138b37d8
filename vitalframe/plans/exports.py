"""Jobs over landed export archives.

Archive-based jobs decode the archives on the executors (see
:mod:`vitalframe.sources.exports`).  Jobs that need both the manifest and the
rows checkpoint the decoded output once, so no archive is unzipped twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import ACTIVE_CALORIES, EXPORT_TABLES
from vitalframe.functions import event_day
from vitalframe.operators.coverage import segment_summary
from vitalframe.operators.joins import routes_with_session
from vitalframe.operators.routes import route_summary
from vitalframe.plans.ingest import ExportIngest, published_rows
from vitalframe.plans.ingest import latest_snapshots as choose_latest
from vitalframe.session import new_work_dir, shared_root
from vitalframe.sources import archives as arch
from vitalframe.sources import exports as ex
from vitalframe.sources.tables import read_table


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_archives")


def _parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _decoded(spark: SparkSession, data_dir: str, tables=()) -> DataFrame:
    shared_root(spark)
    decoded = ex.decode_exports(_archives(spark, data_dir), tables, _parallelism(spark))
    return decoded.checkpoint(eager=True)


def list_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ``.zip`` archives with the person and snapshot named by their paths."""
    return arch.list_archives(_archives(spark, data_dir))


def locate_export_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """The database member ingestion reads from each landed archive."""
    return arch.locate_export_member(_archives(spark, data_dir), _parallelism(spark))


def failed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed archives that cannot be read, with the kind of failure."""
    decoded = ex.decode_exports(_archives(spark, data_dir), (), _parallelism(spark))
    return ex.failed_exports(decoded, _archives(spark, data_dir))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, missing and extra columns per archive and allow-listed table."""
    decoded = ex.decode_exports(_archives(spark, data_dir), (), _parallelism(spark))
    return ex.schema_drift(decoded)


def extract_step_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed step records of every loadable export, no deduplication."""
    decoded = ex.decode_exports(_archives(spark, data_dir), ["steps_record_table"],
                                _parallelism(spark))
    return ex.rows_of(decoded, "steps_record_table").drop("path")


def extract_active_calories_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-calorie records of every loadable export, from either source column."""
    decoded = ex.decode_exports(_archives(spark, data_dir), [ACTIVE_CALORIES],
                                _parallelism(spark))
    return ex.rows_of(decoded, ACTIVE_CALORIES).drop("path")


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and table, the newest export whose table loaded."""
    decoded = ex.decode_exports(_archives(spark, data_dir), (), _parallelism(spark))
    return choose_latest(ex.manifest_of(decoded))


def published(spark: SparkSession, data_dir: str, tables) -> dict[str, DataFrame]:
    """Published rows of ``tables``: each person's newest loaded export per table."""
    decoded = _decoded(spark, data_dir, tables)
    latest = choose_latest(ex.manifest_of(decoded))
    return {t: published_rows(decoded, latest, t) for t in tables}


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance per person and UTC day from each person's newest loaded export."""
    rows = published(spark, data_dir, ["distance_record_table"])["distance_record_table"]
    return (rows.filter(F.col("start_time").isNotNull())
            .groupBy("subject_id", event_day("start_time").alias("day"))
            .agg(F.count("*").alias("n"), F.sum("distance").alias("distance_m")))


def daily_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight readings per person and UTC day from each person's newest loaded export."""
    rows = published(spark, data_dir, ["weight_record_table"])["weight_record_table"]
    return (rows.filter(F.col("time").isNotNull())
            .groupBy("subject_id", event_day("time").alias("day"))
            .agg(F.count("weight").alias("n"), F.min("weight").alias("min_kg"),
                 F.avg("weight").alias("avg_kg"), F.max("weight").alias("max_kg")))


# Value column of each table that daily_metric summarises.
METRICS = {
    "elevation_gained_record_table": "elevation",
    "speed_record_table": "speed",
    "steps_cadence_record_table": "rate",
    "vo2_max_record_table": "vo2_max_milliliters_per_minute_per_kilogram",
}


def daily_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elevation gained, speed, step cadence and VO2 max per person and UTC day.

    Only elevation adds up over a day, so the other tables have no total.
    """
    rows = None
    for table, df in published(spark, data_dir, list(METRICS)).items():
        time = EXPORT_TABLES[table].time_column
        part = df.filter(F.col(time).isNotNull()).select(
            F.lit(table).alias("table_name"), "subject_id", event_day(time).alias("day"), F.col(METRICS[table]).alias("value"))
        rows = part if rows is None else rows.unionByName(part)
    adds_up = F.col("table_name") == "elevation_gained_record_table"
    return rows.groupBy("table_name", "subject_id", "day").agg(
        F.count("value").alias("n"), F.min("value").alias("min_value"), F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"), F.sum(F.when(adds_up, F.col("value"))).alias("total"))


def workout_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, ascent and time range of each published GPS route."""
    t = published(spark, data_dir, ["exercise_route_table", "exercise_session_record_table"])
    return route_summary(t["exercise_route_table"], t["exercise_session_record_table"])


def workout_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetitions, weight moved, active time and rest of each published workout's segments."""
    t = published(spark, data_dir, ["exercise_segments_table", "exercise_session_record_table"])
    return segment_summary(t["exercise_segments_table"], t["exercise_session_record_table"])


def exercise_routes_with_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published route points with their workout's times, orphans kept."""
    t = published(spark, data_dir, ["exercise_route_table", "exercise_session_record_table"])
    return routes_with_session(t["exercise_route_table"], t["exercise_session_record_table"])


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed archive into a fresh store and return the manifest."""
    ingest = ExportIngest(spark, new_work_dir(spark, "ingest"))
    return ingest.run(_archives(spark, data_dir))
