-- Hours per stage kind inside each current sleep session.
WITH cur_sleep_sessions AS (
  SELECT DISTINCT t.* FROM sleep_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_sleep_stages AS (
  SELECT DISTINCT t.* FROM sleep_stages t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_stages GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT s.subject_id, s.row_id, (s.end_time - s.start_time) / 3600000.0 AS session_hours,
  coalesce(sum(CASE WHEN g.stage_type = 1 THEN (g.stage_end_time - g.stage_start_time) / 3600000.0 END), 0) AS awake_hours,
  coalesce(sum(CASE WHEN g.stage_type = 4 THEN (g.stage_end_time - g.stage_start_time) / 3600000.0 END), 0) AS light_hours,
  coalesce(sum(CASE WHEN g.stage_type = 5 THEN (g.stage_end_time - g.stage_start_time) / 3600000.0 END), 0) AS deep_hours,
  coalesce(sum(CASE WHEN g.stage_type = 6 THEN (g.stage_end_time - g.stage_start_time) / 3600000.0 END), 0) AS rem_hours,
  coalesce(sum(CASE WHEN g.stage_type NOT IN (1, 4, 5, 6) THEN (g.stage_end_time - g.stage_start_time) / 3600000.0 END), 0) AS other_hours
FROM cur_sleep_sessions s
LEFT JOIN cur_sleep_stages g
  ON g.subject_id = s.subject_id AND g.parent_key = s.row_id
 AND g.stage_start_time IS NOT NULL AND g.stage_end_time IS NOT NULL AND g.stage_type IS NOT NULL
GROUP BY s.subject_id, s.row_id, s.start_time, s.end_time
