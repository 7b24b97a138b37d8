-- Versions of every record: from the export that brings it to the one that lacks it.
WITH records AS (
  SELECT 'step_records' AS table_name, subject_id, row_id, start_time, end_time, count::DOUBLE AS value, snapshot_ms
  FROM step_records
  UNION
  SELECT 'heart_rate_records', subject_id, row_id, start_time, end_time, start_zone_offset, snapshot_ms
  FROM heart_rate_records
  UNION
  SELECT 'sleep_sessions', subject_id, row_id, start_time, end_time, NULL, snapshot_ms FROM sleep_sessions
  UNION
  SELECT 'exercise_sessions', subject_id, row_id, start_time, end_time, exercise_type, snapshot_ms
  FROM exercise_sessions
  UNION
  SELECT 'resting_heart_rates', subject_id, row_id, time, NULL, beats_per_minute, snapshot_ms
  FROM resting_heart_rates
  UNION
  SELECT source_table, subject_id, row_id, start_time, end_time,
         CASE source_table WHEN 'total_calories_burned_record_table' THEN energy
                           ELSE coalesce(active_calories_burned, energy) END, snapshot_ms
  FROM calorie_records),
exports AS (
  SELECT *, lag(snapshot_ms) OVER w AS before, lead(snapshot_ms) OVER w AS after
  FROM (SELECT DISTINCT table_name, subject_id, snapshot_ms FROM records)
  WINDOW w AS (PARTITION BY table_name, subject_id ORDER BY snapshot_ms)),
held AS (
  SELECT r.*, e.after, lag(r.snapshot_ms) OVER w IS NOT DISTINCT FROM e.before AND e.before IS NOT NULL AS goes_on
  FROM records r JOIN exports e USING (table_name, subject_id, snapshot_ms)
  WINDOW w AS (PARTITION BY table_name, subject_id, row_id, start_time, end_time, value ORDER BY r.snapshot_ms)),
runs AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (
    PARTITION BY table_name, subject_id, row_id, start_time, end_time, value ORDER BY snapshot_ms) AS run
  FROM held)
SELECT table_name, subject_id, row_id, start_time, end_time, value, min(snapshot_ms) AS valid_from,
       arg_max_null(after, snapshot_ms) AS valid_to
FROM runs GROUP BY table_name, subject_id, row_id, start_time, end_time, value, run
