"""Table registry.

One place describes every table the package reads or publishes, so ingestion,
views, prompts and queries all agree on names, column order, types, time
columns and parent links.

Two families of tables exist:

* **Export tables** - the 19 allow-listed tables of a phone's health-store
  database.  Ingestion keeps exactly these tables and columns, in this order.
* **Staged tables** - rows already extracted from exports, one copy per export
  that contains them, each row tagged with ``subject_id`` (the person) and
  ``snapshot_ms`` (the export's snapshot time).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG, DOUBLE, STRING = "long", "double", "string"

SPARK_TYPES = {LONG: T.LongType(), DOUBLE: T.DoubleType(), STRING: T.StringType()}


@dataclass(frozen=True)
class ExportTable:
    """An allow-listed table of the exported health-store database."""

    name: str
    columns: tuple[tuple[str, str], ...]
    time_column: str | None = None
    parent: str | None = None
    # Source column names accepted for a wanted column, besides its own name.
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self, prefix: T.StructType | None = None) -> T.StructType:
        fields = list(prefix.fields) if prefix else []
        fields += [T.StructField(c, SPARK_TYPES[t], True) for c, t in self.columns]
        return T.StructType(fields)


# The allow-list of exported tables and the columns kept from each, in the
# order they are published.
EXPORT_TABLES: dict[str, ExportTable] = {t.name: t for t in [
    ExportTable("heart_rate_record_series_table", (
        ("parent_key", LONG), ("beats_per_minute", LONG), ("epoch_millis", LONG)),
        time_column="epoch_millis", parent="heart_rate_record_table"),
    ExportTable("heart_rate_record_table", (
        ("row_id", LONG), ("start_time", LONG), ("end_time", LONG), ("start_zone_offset", LONG)),
        time_column="start_time"),
    ExportTable("steps_record_table", (
        ("row_id", LONG), ("start_time", LONG), ("end_time", LONG), ("count", LONG)),
        time_column="start_time"),
    ExportTable("distance_record_table", (
        ("row_id", LONG), ("start_time", LONG), ("end_time", LONG), ("distance", DOUBLE)),
        time_column="start_time"),
    ExportTable("active_calories_burned_record_table", (
        ("row_id", LONG), ("start_time", LONG), ("end_time", LONG), ("active_calories_burned", DOUBLE)),
        time_column="start_time", aliases={"active_calories_burned": "energy"}),
    ExportTable("exercise_session_record_table", (
        ("row_id", LONG), ("start_time", LONG), ("end_time", LONG), ("exercise_type", LONG)),
        time_column="start_time"),
    ExportTable("sleep_session_record_table", (
        ("row_id", LONG), ("start_time", LONG), ("end_time", LONG)),
        time_column="start_time"),
    ExportTable("sleep_stages_table", (
        ("parent_key", LONG), ("stage_type", LONG), ("stage_start_time", LONG), ("stage_end_time", LONG)),
        time_column="stage_start_time", parent="sleep_session_record_table"),
    ExportTable("weight_record_table", (
        ("row_id", LONG), ("time", LONG), ("weight", DOUBLE)),
        time_column="time"),
    ExportTable("resting_heart_rate_record_table", (
        ("row_id", LONG), ("time", LONG), ("beats_per_minute", LONG)),
        time_column="time"),
    ExportTable("vo2_max_record_table", (
        ("row_id", LONG), ("start_time", LONG), ("vo2_max_milliliters_per_minute_per_kilogram", DOUBLE)),
        time_column="start_time"),
    ExportTable("application_info_table", (
        ("row_id", LONG), ("package_name", STRING), ("app_name", STRING))),
    ExportTable("device_info_table", (
        ("row_id", LONG), ("manufacturer", STRING), ("model", STRING), ("type", LONG))),
    ExportTable("steps_cadence_record_table", (
        ("parent_key", LONG), ("rate", DOUBLE), ("epoch_millis", LONG)),
        time_column="epoch_millis"),
    ExportTable("speed_record_table", (
        ("parent_key", LONG), ("speed", DOUBLE), ("epoch_millis", LONG)),
        time_column="epoch_millis"),
    ExportTable("total_calories_burned_record_table", (
        ("row_id", LONG), ("start_time", LONG), ("end_time", LONG), ("energy", DOUBLE)),
        time_column="start_time"),
    ExportTable("exercise_route_table", (
        ("parent_key", LONG), ("timestamp_millis", LONG), ("longitude", DOUBLE), ("latitude", DOUBLE),
        ("altitude", DOUBLE)),
        time_column="timestamp_millis", parent="exercise_session_record_table"),
    ExportTable("elevation_gained_record_table", (
        ("row_id", LONG), ("start_time", LONG), ("end_time", LONG), ("elevation", DOUBLE)),
        time_column="start_time"),
    ExportTable("exercise_segments_table", (
        ("parent_key", LONG), ("segment_start_time", LONG), ("segment_end_time", LONG),
        ("segment_type", LONG), ("repetitions_count", LONG), ("weight_grams", DOUBLE), ("set_index", LONG)),
        time_column="segment_start_time", parent="exercise_session_record_table"),
]}

# The member of an export ZIP that holds the database.
EXPORT_MEMBER_SUFFIX = "health_connect_export.db"

# Ids every ingested or staged row carries.
ID_COLUMNS = T.StructType([
    T.StructField("subject_id", T.LongType(), True),
    T.StructField("snapshot_ms", T.LongType(), True),
])


@dataclass(frozen=True)
class StagedTable:
    """A staged table: export rows tagged with ``subject_id`` and ``snapshot_ms``."""

    name: str
    time_column: str
    published_as: str
    # Extra columns that, with subject_id, pick the rows of one export.
    partition_columns: tuple[str, ...] = ()


STAGED_TABLES: dict[str, StagedTable] = {t.name: t for t in [
    StagedTable("step_records", "start_time", "steps_record_table"),
    StagedTable("heart_rate_records", "start_time", "heart_rate_record_table"),
    StagedTable("heart_rate_samples", "epoch_millis", "heart_rate_record_series_table"),
    StagedTable("sleep_sessions", "start_time", "sleep_session_record_table"),
    StagedTable("sleep_stages", "stage_start_time", "sleep_stages_table"),
    StagedTable("exercise_sessions", "start_time", "exercise_session_record_table"),
    StagedTable("resting_heart_rates", "time", "resting_heart_rate_record_table"),
    StagedTable("calorie_records", "start_time", "", partition_columns=("source_table",)),
]}

# calorie_records holds two export tables, told apart by ``source_table``.
TOTAL_CALORIES = "total_calories_burned_record_table"
ACTIVE_CALORIES = "active_calories_burned_record_table"
CALORIE_SOURCES = (TOTAL_CALORIES, ACTIVE_CALORIES)


def export_table(name: str) -> ExportTable:
    try:
        return EXPORT_TABLES[name]
    except KeyError:
        raise KeyError(f"{name!r} is not an allow-listed export table") from None
