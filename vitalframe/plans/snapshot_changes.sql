-- Step records added, removed and changed by each export against the previous one.
WITH d AS (SELECT DISTINCT subject_id, snapshot_ms, row_id, start_time, end_time, count FROM step_records),
e AS (
  SELECT subject_id, snapshot_ms,
         lag(snapshot_ms) OVER (PARTITION BY subject_id ORDER BY snapshot_ms) AS prev_snapshot_ms
  FROM (SELECT DISTINCT subject_id, snapshot_ms FROM step_records)
)
SELECT e.subject_id, e.snapshot_ms, e.prev_snapshot_ms,
  (SELECT count(*) FROM d WHERE d.subject_id = e.subject_id AND d.snapshot_ms = e.snapshot_ms) AS rows,
  (SELECT count(*) FROM d c WHERE c.subject_id = e.subject_id AND c.snapshot_ms = e.snapshot_ms
     AND NOT EXISTS (SELECT 1 FROM d p WHERE p.subject_id = c.subject_id AND p.snapshot_ms = e.prev_snapshot_ms
                                       AND p.row_id = c.row_id)) AS added,
  (SELECT count(*) FROM d p WHERE p.subject_id = e.subject_id AND p.snapshot_ms = e.prev_snapshot_ms
     AND NOT EXISTS (SELECT 1 FROM d c WHERE c.subject_id = p.subject_id AND c.snapshot_ms = e.snapshot_ms
                                       AND c.row_id = p.row_id)) AS removed,
  (SELECT count(*) FROM d c JOIN d p ON p.subject_id = c.subject_id AND p.row_id = c.row_id
     WHERE c.subject_id = e.subject_id AND c.snapshot_ms = e.snapshot_ms AND p.snapshot_ms = e.prev_snapshot_ms
       AND (c.start_time IS DISTINCT FROM p.start_time OR c.end_time IS DISTINCT FROM p.end_time
            OR c.count IS DISTINCT FROM p.count)) AS changed
FROM e
