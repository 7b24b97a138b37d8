-- Published step records after merging exports taken from 2026-03-18T00:00Z onwards.
WITH before AS (
  SELECT DISTINCT s.* FROM step_records s
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records WHERE snapshot_ms < 1773792000000 GROUP BY 1) l
    ON s.subject_id = l.subject_id AND s.snapshot_ms = l.m
),
incoming AS (
  SELECT DISTINCT s.* FROM step_records s
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records WHERE snapshot_ms >= 1773792000000 GROUP BY 1) l
    ON s.subject_id = l.subject_id AND s.snapshot_ms = l.m
)
SELECT subject_id, snapshot_ms, row_id, start_time, end_time, count FROM incoming
UNION ALL
SELECT subject_id, snapshot_ms, row_id, start_time, end_time, count FROM before
WHERE subject_id NOT IN (SELECT subject_id FROM incoming)
