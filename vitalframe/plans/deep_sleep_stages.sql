-- Current deep-sleep stages with their duration in hours.
WITH cur_sleep_stages AS (
  SELECT DISTINCT t.* FROM sleep_stages t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_stages GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT subject_id, parent_key, stage_start_time, stage_end_time,
       (stage_end_time - stage_start_time) / 3600000.0 AS hours
FROM cur_sleep_stages WHERE stage_type = 5
