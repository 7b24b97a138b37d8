"""Column expressions used across the package.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from vitalframe.functions.time import (MS_PER_DAY, MS_PER_HOUR, day_start_ms, duration_hours,
                                       event_day, event_timestamp, iso_time,
                                       record_age_hours, unix_ms)
from vitalframe.functions.labels import sleep_stage_label, weekday_name
from vitalframe.functions.text import (clean_question, question_accepted, row_json,
                                       strip_code_fence, trim_unicode)
from vitalframe.functions.paths import path_long_value, snapshot_ms_from_path, subject_id_from_path

__all__ = [
    "MS_PER_DAY", "MS_PER_HOUR", "day_start_ms", "duration_hours", "event_day", "event_timestamp",
    "iso_time",
    "record_age_hours", "unix_ms", "sleep_stage_label", "weekday_name", "clean_question",
    "question_accepted", "row_json", "strip_code_fence", "trim_unicode", "path_long_value",
    "snapshot_ms_from_path", "subject_id_from_path",
]
