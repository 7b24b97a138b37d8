-- Export chosen and its distinct row count per published table and person.
SELECT 'step_records' AS table_name, t.subject_id, t.snapshot_ms, count(*) AS row_count
FROM (SELECT DISTINCT * FROM step_records) t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records GROUP BY 1) l
  ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
GROUP BY 1, 2, 3
UNION ALL
SELECT 'heart_rate_records' AS table_name, t.subject_id, t.snapshot_ms, count(*) AS row_count
FROM (SELECT DISTINCT * FROM heart_rate_records) t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_records GROUP BY 1) l
  ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
GROUP BY 1, 2, 3
UNION ALL
SELECT 'heart_rate_samples' AS table_name, t.subject_id, t.snapshot_ms, count(*) AS row_count
FROM (SELECT DISTINCT * FROM heart_rate_samples) t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_samples GROUP BY 1) l
  ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
GROUP BY 1, 2, 3
UNION ALL
SELECT 'sleep_sessions' AS table_name, t.subject_id, t.snapshot_ms, count(*) AS row_count
FROM (SELECT DISTINCT * FROM sleep_sessions) t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_sessions GROUP BY 1) l
  ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
GROUP BY 1, 2, 3
UNION ALL
SELECT 'sleep_stages' AS table_name, t.subject_id, t.snapshot_ms, count(*) AS row_count
FROM (SELECT DISTINCT * FROM sleep_stages) t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_stages GROUP BY 1) l
  ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
GROUP BY 1, 2, 3
UNION ALL
SELECT 'exercise_sessions' AS table_name, t.subject_id, t.snapshot_ms, count(*) AS row_count
FROM (SELECT DISTINCT * FROM exercise_sessions) t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM exercise_sessions GROUP BY 1) l
  ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
GROUP BY 1, 2, 3
UNION ALL
SELECT 'resting_heart_rates' AS table_name, t.subject_id, t.snapshot_ms, count(*) AS row_count
FROM (SELECT DISTINCT * FROM resting_heart_rates) t JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM resting_heart_rates GROUP BY 1) l
  ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
GROUP BY 1, 2, 3
UNION ALL
SELECT t.source_table AS table_name, t.subject_id, t.snapshot_ms, count(*) AS row_count
FROM (SELECT DISTINCT * FROM calorie_records) t
JOIN (SELECT subject_id, source_table, max(snapshot_ms) AS m FROM calorie_records GROUP BY 1, 2) l
  ON t.subject_id = l.subject_id AND t.source_table = l.source_table AND t.snapshot_ms = l.m
GROUP BY 1, 2, 3
