-- Daily mean resting heart rate this month (2026-03-02 to 2026-04-01).
WITH cur_resting_heart_rates AS (
  SELECT DISTINCT t.* FROM resting_heart_rates t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM resting_heart_rates GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT subject_id, (DATE '1970-01-01' + CAST(floor(time / 86400000.0) AS INTEGER)) AS day, avg(beats_per_minute) AS avg_bpm FROM cur_resting_heart_rates
WHERE time >= 1772409600000 AND time < 1775088000000
GROUP BY 1, 2 ORDER BY 1, 2
