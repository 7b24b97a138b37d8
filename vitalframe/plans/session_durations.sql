-- Sleep and exercise sessions with their duration in hours.
WITH cur_sleep_sessions AS (
  SELECT DISTINCT t.* FROM sleep_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_exercise_sessions AS (
  SELECT DISTINCT t.* FROM exercise_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM exercise_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT 'sleep' AS kind, subject_id, row_id, start_time, (end_time - start_time) / 3600000.0 AS hours
FROM cur_sleep_sessions
UNION ALL
SELECT 'exercise' AS kind, subject_id, row_id, start_time, (end_time - start_time) / 3600000.0 AS hours
FROM cur_exercise_sessions
