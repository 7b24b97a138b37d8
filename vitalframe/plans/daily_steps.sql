-- Steps per person and UTC start day over current rows.
WITH cur_step_records AS (
  SELECT DISTINCT t.* FROM step_records t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT subject_id, (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER)) AS day, CAST(sum(count) AS BIGINT) AS steps
FROM cur_step_records WHERE start_time IS NOT NULL
GROUP BY 1, 2
