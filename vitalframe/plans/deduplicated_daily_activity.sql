-- Steps, workout hours and sleep hours per person and UTC day, each moment counted once.
WITH rows AS (
  SELECT 'steps' AS kind, subject_id, snapshot_ms, start_time, end_time, count FROM step_records
  UNION ALL SELECT 'workout', subject_id, snapshot_ms, start_time, end_time, 0 FROM exercise_sessions
  UNION ALL SELECT 'sleep', subject_id, snapshot_ms, start_time, end_time, 0 FROM sleep_sessions
), usable AS (
  SELECT DISTINCT kind, subject_id, start_time, end_time, count::DOUBLE / (end_time - start_time) AS rate
  FROM (SELECT *, max(snapshot_ms) OVER (PARTITION BY kind, subject_id) AS newest FROM rows)
  WHERE snapshot_ms = newest AND end_time > start_time AND count IS NOT NULL
), parts AS (
  SELECT kind, subject_id, d, rate, greatest(start_time, d * 86400000) AS s, least(end_time, (d + 1) * 86400000) AS e
  FROM (SELECT *, unnest(range(CAST(floor(start_time / 86400000.0) AS BIGINT),
                               CAST(floor((end_time - 1) / 86400000.0) AS BIGINT) + 1)) AS d FROM usable)
), stretches AS (
  SELECT kind, subject_id, d, t, lead(t) OVER (PARTITION BY kind, subject_id, d ORDER BY t) AS until
  FROM (SELECT kind, subject_id, d, s AS t FROM parts UNION SELECT kind, subject_id, d, e FROM parts)
), covered AS (
  SELECT kind, subject_id, d, t, until - t AS ms, max(rate) AS rate
  FROM stretches JOIN parts USING (kind, subject_id, d) WHERE s <= t AND e >= until GROUP BY ALL
)
SELECT subject_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       sum(rate * ms) FILTER (kind = 'steps') AS steps,
       sum(ms) FILTER (kind = 'workout') / 3600000.0 AS workout_hours,
       sum(ms) FILTER (kind = 'sleep') / 3600000.0 AS sleep_hours
FROM covered GROUP BY subject_id, d
