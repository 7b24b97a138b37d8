-- Current records timed after their export's snapshot, per table and person.
SELECT 'step_records' AS table_name, subject_id, count(start_time) AS timed_rows,
       count(*) FILTER (WHERE start_time > snapshot_ms) AS rows_after_snapshot,
       max(CASE WHEN start_time > snapshot_ms THEN start_time - snapshot_ms END) AS max_ahead_ms
FROM (SELECT DISTINCT x.* FROM step_records x JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records GROUP BY 1) l
      ON x.subject_id = l.subject_id AND x.snapshot_ms = l.m) GROUP BY subject_id
UNION ALL
SELECT 'heart_rate_records' AS table_name, subject_id, count(start_time) AS timed_rows,
       count(*) FILTER (WHERE start_time > snapshot_ms) AS rows_after_snapshot,
       max(CASE WHEN start_time > snapshot_ms THEN start_time - snapshot_ms END) AS max_ahead_ms
FROM (SELECT DISTINCT x.* FROM heart_rate_records x JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_records GROUP BY 1) l
      ON x.subject_id = l.subject_id AND x.snapshot_ms = l.m) GROUP BY subject_id
UNION ALL
SELECT 'heart_rate_samples' AS table_name, subject_id, count(epoch_millis) AS timed_rows,
       count(*) FILTER (WHERE epoch_millis > snapshot_ms) AS rows_after_snapshot,
       max(CASE WHEN epoch_millis > snapshot_ms THEN epoch_millis - snapshot_ms END) AS max_ahead_ms
FROM (SELECT DISTINCT x.* FROM heart_rate_samples x JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_samples GROUP BY 1) l
      ON x.subject_id = l.subject_id AND x.snapshot_ms = l.m) GROUP BY subject_id
UNION ALL
SELECT 'sleep_sessions' AS table_name, subject_id, count(start_time) AS timed_rows,
       count(*) FILTER (WHERE start_time > snapshot_ms) AS rows_after_snapshot,
       max(CASE WHEN start_time > snapshot_ms THEN start_time - snapshot_ms END) AS max_ahead_ms
FROM (SELECT DISTINCT x.* FROM sleep_sessions x JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_sessions GROUP BY 1) l
      ON x.subject_id = l.subject_id AND x.snapshot_ms = l.m) GROUP BY subject_id
UNION ALL
SELECT 'sleep_stages' AS table_name, subject_id, count(stage_start_time) AS timed_rows,
       count(*) FILTER (WHERE stage_start_time > snapshot_ms) AS rows_after_snapshot,
       max(CASE WHEN stage_start_time > snapshot_ms THEN stage_start_time - snapshot_ms END) AS max_ahead_ms
FROM (SELECT DISTINCT x.* FROM sleep_stages x JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_stages GROUP BY 1) l
      ON x.subject_id = l.subject_id AND x.snapshot_ms = l.m) GROUP BY subject_id
UNION ALL
SELECT 'exercise_sessions' AS table_name, subject_id, count(start_time) AS timed_rows,
       count(*) FILTER (WHERE start_time > snapshot_ms) AS rows_after_snapshot,
       max(CASE WHEN start_time > snapshot_ms THEN start_time - snapshot_ms END) AS max_ahead_ms
FROM (SELECT DISTINCT x.* FROM exercise_sessions x JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM exercise_sessions GROUP BY 1) l
      ON x.subject_id = l.subject_id AND x.snapshot_ms = l.m) GROUP BY subject_id
UNION ALL
SELECT 'resting_heart_rates' AS table_name, subject_id, count(time) AS timed_rows,
       count(*) FILTER (WHERE time > snapshot_ms) AS rows_after_snapshot,
       max(CASE WHEN time > snapshot_ms THEN time - snapshot_ms END) AS max_ahead_ms
FROM (SELECT DISTINCT x.* FROM resting_heart_rates x JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM resting_heart_rates GROUP BY 1) l
      ON x.subject_id = l.subject_id AND x.snapshot_ms = l.m) GROUP BY subject_id
UNION ALL
SELECT source_table AS table_name, subject_id, count(start_time) AS timed_rows,
       count(*) FILTER (WHERE start_time > snapshot_ms) AS rows_after_snapshot,
       max(CASE WHEN start_time > snapshot_ms THEN start_time - snapshot_ms END) AS max_ahead_ms
FROM (SELECT DISTINCT x.* FROM calorie_records x
      JOIN (SELECT subject_id, source_table, max(snapshot_ms) AS m FROM calorie_records GROUP BY 1, 2) l
      ON x.subject_id = l.subject_id AND x.source_table = l.source_table AND x.snapshot_ms = l.m)
GROUP BY source_table, subject_id
