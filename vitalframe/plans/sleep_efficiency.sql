-- Share of each current sleep session's staged hours spent asleep (light, deep, REM).
WITH ss AS (
  SELECT DISTINCT t.* FROM sleep_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_sessions GROUP BY 1) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
),
st AS (
  SELECT DISTINCT t.* FROM sleep_stages t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_stages GROUP BY 1) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
),
h AS (
  SELECT s.subject_id, s.row_id,
    coalesce(sum(CASE WHEN g.stage_type IN (4, 5, 6) THEN (g.stage_end_time - g.stage_start_time) / 3600000.0 END), 0) AS asleep_hours,
    coalesce(sum((g.stage_end_time - g.stage_start_time) / 3600000.0), 0) AS staged_hours
  FROM ss s LEFT JOIN st g
    ON g.subject_id = s.subject_id AND g.parent_key = s.row_id
   AND g.stage_start_time IS NOT NULL AND g.stage_end_time IS NOT NULL AND g.stage_type IS NOT NULL
  GROUP BY s.subject_id, s.row_id
)
SELECT subject_id, row_id, asleep_hours, staged_hours,
       CASE WHEN staged_hours <> 0 THEN asleep_hours / staged_hours END AS efficiency
FROM h
