-- Weekday with the highest mean daily step total; ties to the earlier day, Sunday first.
WITH cur_step_records AS (
  SELECT DISTINCT t.* FROM step_records t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
),
d AS (
  SELECT subject_id, (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER)) AS day, sum(count) AS steps FROM cur_step_records
  WHERE start_time IS NOT NULL GROUP BY 1, 2
),
w AS (
  SELECT subject_id, dayofweek(day) AS dow, avg(steps) AS avg_steps FROM d WHERE steps IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY avg_steps DESC, dow ASC) AS rn FROM w
)
SELECT subject_id,
       ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][dow + 1] AS weekday,
       avg_steps
FROM r WHERE rn = 1
