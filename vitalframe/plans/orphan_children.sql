-- Current child rows and orphans (no current parent) per child table and person.
WITH cur_sleep_sessions AS (
  SELECT DISTINCT t.* FROM sleep_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_sleep_stages AS (
  SELECT DISTINCT t.* FROM sleep_stages t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_stages GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_heart_rate_records AS (
  SELECT DISTINCT t.* FROM heart_rate_records t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_records GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_heart_rate_samples AS (
  SELECT DISTINCT t.* FROM heart_rate_samples t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_samples GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT 'sleep_stages' AS table_name, c.subject_id, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cur_sleep_sessions p
                                          WHERE p.subject_id = c.subject_id AND p.row_id = c.parent_key)) AS orphan_rows
FROM cur_sleep_stages c GROUP BY c.subject_id
UNION ALL
SELECT 'heart_rate_samples' AS table_name, c.subject_id, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cur_heart_rate_records p
                                          WHERE p.subject_id = c.subject_id AND p.row_id = c.parent_key)) AS orphan_rows
FROM cur_heart_rate_samples c GROUP BY c.subject_id
