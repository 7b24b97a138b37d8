-- Sleep-stage hours per person, UTC day and stage label.
WITH cur_sleep_stages AS (
  SELECT DISTINCT t.* FROM sleep_stages t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_stages GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT subject_id, (DATE '1970-01-01' + CAST(floor(stage_start_time / 86400000.0) AS INTEGER)) AS day,
       CASE WHEN stage_type IS NULL THEN NULL WHEN stage_type = 1 THEN 'awake' WHEN stage_type = 4 THEN 'light'
            WHEN stage_type = 5 THEN 'deep' WHEN stage_type = 6 THEN 'rem' ELSE 'unknown' END AS stage,
       sum(CASE WHEN stage_end_time IS NOT NULL THEN (stage_end_time - stage_start_time) / 3600000.0 END) AS hours
FROM cur_sleep_stages WHERE stage_start_time IS NOT NULL
GROUP BY 1, 2, 3
