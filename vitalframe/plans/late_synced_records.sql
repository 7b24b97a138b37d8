-- Step records first seen in a later export although they started before the previous export.
WITH f AS (
  SELECT subject_id, row_id, min(snapshot_ms) AS first_snapshot_ms FROM step_records GROUP BY 1, 2
),
fs AS (
  SELECT f.subject_id, f.row_id, f.first_snapshot_ms,
         (SELECT min(s.start_time) FROM step_records s WHERE s.subject_id = f.subject_id AND s.row_id = f.row_id
            AND s.snapshot_ms = f.first_snapshot_ms) AS start_time,
         (SELECT max(s.snapshot_ms) FROM step_records s WHERE s.subject_id = f.subject_id
            AND s.snapshot_ms < f.first_snapshot_ms) AS prev_snapshot_ms
  FROM f
)
SELECT subject_id, row_id, start_time, first_snapshot_ms, prev_snapshot_ms, first_snapshot_ms - start_time AS lag_ms
FROM fs WHERE prev_snapshot_ms IS NOT NULL AND start_time < prev_snapshot_ms
