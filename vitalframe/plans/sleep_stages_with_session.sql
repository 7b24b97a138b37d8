-- Current sleep stages with their session's times; orphans kept.
WITH cur_sleep_sessions AS (
  SELECT DISTINCT t.* FROM sleep_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_sleep_stages AS (
  SELECT DISTINCT t.* FROM sleep_stages t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_stages GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT g.subject_id, g.parent_key, g.stage_type, g.stage_start_time, g.stage_end_time,
       s.start_time AS session_start_time, s.end_time AS session_end_time
FROM cur_sleep_stages g LEFT JOIN cur_sleep_sessions s
  ON g.subject_id = s.subject_id AND g.parent_key = s.row_id
