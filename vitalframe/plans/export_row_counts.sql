-- Rows, distinct rows and duplicates per staged table, person and export.
WITH c AS (
SELECT 'step_records' AS table_name, r.subject_id, r.snapshot_ms, r.rows, d.distinct_rows
FROM (SELECT subject_id, snapshot_ms, count(*) AS rows FROM step_records GROUP BY 1, 2) r
JOIN (SELECT subject_id, snapshot_ms, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM step_records) GROUP BY 1, 2) d
  USING (subject_id, snapshot_ms)
UNION ALL
SELECT 'heart_rate_records' AS table_name, r.subject_id, r.snapshot_ms, r.rows, d.distinct_rows
FROM (SELECT subject_id, snapshot_ms, count(*) AS rows FROM heart_rate_records GROUP BY 1, 2) r
JOIN (SELECT subject_id, snapshot_ms, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM heart_rate_records) GROUP BY 1, 2) d
  USING (subject_id, snapshot_ms)
UNION ALL
SELECT 'heart_rate_samples' AS table_name, r.subject_id, r.snapshot_ms, r.rows, d.distinct_rows
FROM (SELECT subject_id, snapshot_ms, count(*) AS rows FROM heart_rate_samples GROUP BY 1, 2) r
JOIN (SELECT subject_id, snapshot_ms, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM heart_rate_samples) GROUP BY 1, 2) d
  USING (subject_id, snapshot_ms)
UNION ALL
SELECT 'sleep_sessions' AS table_name, r.subject_id, r.snapshot_ms, r.rows, d.distinct_rows
FROM (SELECT subject_id, snapshot_ms, count(*) AS rows FROM sleep_sessions GROUP BY 1, 2) r
JOIN (SELECT subject_id, snapshot_ms, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sleep_sessions) GROUP BY 1, 2) d
  USING (subject_id, snapshot_ms)
UNION ALL
SELECT 'sleep_stages' AS table_name, r.subject_id, r.snapshot_ms, r.rows, d.distinct_rows
FROM (SELECT subject_id, snapshot_ms, count(*) AS rows FROM sleep_stages GROUP BY 1, 2) r
JOIN (SELECT subject_id, snapshot_ms, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sleep_stages) GROUP BY 1, 2) d
  USING (subject_id, snapshot_ms)
UNION ALL
SELECT 'exercise_sessions' AS table_name, r.subject_id, r.snapshot_ms, r.rows, d.distinct_rows
FROM (SELECT subject_id, snapshot_ms, count(*) AS rows FROM exercise_sessions GROUP BY 1, 2) r
JOIN (SELECT subject_id, snapshot_ms, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM exercise_sessions) GROUP BY 1, 2) d
  USING (subject_id, snapshot_ms)
UNION ALL
SELECT 'resting_heart_rates' AS table_name, r.subject_id, r.snapshot_ms, r.rows, d.distinct_rows
FROM (SELECT subject_id, snapshot_ms, count(*) AS rows FROM resting_heart_rates GROUP BY 1, 2) r
JOIN (SELECT subject_id, snapshot_ms, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM resting_heart_rates) GROUP BY 1, 2) d
  USING (subject_id, snapshot_ms)
UNION ALL
SELECT 'calorie_records' AS table_name, r.subject_id, r.snapshot_ms, r.rows, d.distinct_rows
FROM (SELECT subject_id, snapshot_ms, count(*) AS rows FROM calorie_records GROUP BY 1, 2) r
JOIN (SELECT subject_id, snapshot_ms, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM calorie_records) GROUP BY 1, 2) d
  USING (subject_id, snapshot_ms)
)
SELECT table_name, subject_id, snapshot_ms, rows, distinct_rows, rows - distinct_rows AS duplicate_rows,
       rows - distinct_rows > 0 AS redelivered
FROM c
