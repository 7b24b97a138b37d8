-- Mean sleep-session length per person over all history.
WITH cur_sleep_sessions AS (
  SELECT DISTINCT t.* FROM sleep_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT subject_id, sum((end_time - start_time) / 3600000.0) / count(*) AS avg_hours, count(*) AS n_sessions
FROM cur_sleep_sessions WHERE start_time IS NOT NULL AND end_time IS NOT NULL
GROUP BY 1
