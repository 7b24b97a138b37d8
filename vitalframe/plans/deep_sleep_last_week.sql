-- Deep-sleep hours of stages starting last week (2026-03-18 to 2026-03-24).
WITH cur_sleep_stages AS (
  SELECT DISTINCT t.* FROM sleep_stages t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_stages GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT subject_id,
       sum(CASE WHEN stage_end_time IS NOT NULL THEN (stage_end_time - stage_start_time) / 3600000.0 END) AS deep_hours
FROM cur_sleep_stages
WHERE stage_type = 5 AND stage_start_time >= 1773792000000 AND stage_start_time < 1774396800000
GROUP BY 1
