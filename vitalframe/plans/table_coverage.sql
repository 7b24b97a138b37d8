-- Current rows, time range and days covered per published table and person.
SELECT 'step_records' AS table_name, subject_id, count(*) AS row_count, min(start_time) AS first_ms, max(start_time) AS last_ms,
       count(DISTINCT (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER))) AS days
FROM (SELECT DISTINCT t.* FROM step_records t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records GROUP BY 1) l
      ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m)
GROUP BY subject_id
UNION ALL
SELECT 'heart_rate_records' AS table_name, subject_id, count(*) AS row_count, min(start_time) AS first_ms, max(start_time) AS last_ms,
       count(DISTINCT (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER))) AS days
FROM (SELECT DISTINCT t.* FROM heart_rate_records t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_records GROUP BY 1) l
      ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m)
GROUP BY subject_id
UNION ALL
SELECT 'heart_rate_samples' AS table_name, subject_id, count(*) AS row_count, min(epoch_millis) AS first_ms, max(epoch_millis) AS last_ms,
       count(DISTINCT (DATE '1970-01-01' + CAST(floor(epoch_millis / 86400000.0) AS INTEGER))) AS days
FROM (SELECT DISTINCT t.* FROM heart_rate_samples t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_samples GROUP BY 1) l
      ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m)
GROUP BY subject_id
UNION ALL
SELECT 'sleep_sessions' AS table_name, subject_id, count(*) AS row_count, min(start_time) AS first_ms, max(start_time) AS last_ms,
       count(DISTINCT (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER))) AS days
FROM (SELECT DISTINCT t.* FROM sleep_sessions t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_sessions GROUP BY 1) l
      ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m)
GROUP BY subject_id
UNION ALL
SELECT 'sleep_stages' AS table_name, subject_id, count(*) AS row_count, min(stage_start_time) AS first_ms, max(stage_start_time) AS last_ms,
       count(DISTINCT (DATE '1970-01-01' + CAST(floor(stage_start_time / 86400000.0) AS INTEGER))) AS days
FROM (SELECT DISTINCT t.* FROM sleep_stages t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_stages GROUP BY 1) l
      ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m)
GROUP BY subject_id
UNION ALL
SELECT 'exercise_sessions' AS table_name, subject_id, count(*) AS row_count, min(start_time) AS first_ms, max(start_time) AS last_ms,
       count(DISTINCT (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER))) AS days
FROM (SELECT DISTINCT t.* FROM exercise_sessions t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM exercise_sessions GROUP BY 1) l
      ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m)
GROUP BY subject_id
UNION ALL
SELECT 'resting_heart_rates' AS table_name, subject_id, count(*) AS row_count, min(time) AS first_ms, max(time) AS last_ms,
       count(DISTINCT (DATE '1970-01-01' + CAST(floor(time / 86400000.0) AS INTEGER))) AS days
FROM (SELECT DISTINCT t.* FROM resting_heart_rates t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM resting_heart_rates GROUP BY 1) l
      ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m)
GROUP BY subject_id
UNION ALL
SELECT source_table AS table_name, subject_id, count(*) AS row_count, min(start_time) AS first_ms,
       max(start_time) AS last_ms,
       count(DISTINCT (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER))) AS days
FROM (SELECT DISTINCT t.* FROM calorie_records t
      JOIN (SELECT subject_id, source_table, max(snapshot_ms) AS m FROM calorie_records GROUP BY 1, 2) l
      ON t.subject_id = l.subject_id AND t.source_table = l.source_table AND t.snapshot_ms = l.m)
GROUP BY source_table, subject_id
