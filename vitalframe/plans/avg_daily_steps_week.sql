-- Mean of daily step totals this week (2026-03-25 to 2026-04-01), days with data only.
WITH cur_step_records AS (
  SELECT DISTINCT t.* FROM step_records t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
),
d AS (
  SELECT subject_id, (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER)) AS day, sum(count) AS steps FROM cur_step_records
  WHERE start_time >= 1774396800000 AND start_time < 1775088000000 GROUP BY 1, 2
)
SELECT subject_id, avg(steps) AS avg_steps, count(*) AS n_days FROM d WHERE steps IS NOT NULL GROUP BY 1
