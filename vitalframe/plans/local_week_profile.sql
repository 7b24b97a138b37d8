-- Mean steps and heart rate per person, local weekday and hour.
WITH points AS (
  SELECT DISTINCT 'steps' AS kind, subject_id, snapshot_ms, start_time AS t, count AS value, row_id, end_time FROM step_records
  UNION ALL SELECT DISTINCT 'bpm', subject_id, snapshot_ms, epoch_millis, beats_per_minute, parent_key, NULL FROM heart_rate_samples
), cur AS (
  SELECT * FROM (SELECT *, max(snapshot_ms) OVER (PARTITION BY kind, subject_id) AS newest FROM points)
  WHERE snapshot_ms = newest AND t IS NOT NULL
), offsets AS (
  SELECT subject_id, start_time, arg_max(start_zone_offset, row_id) AS seconds
  FROM (SELECT *, max(snapshot_ms) OVER (PARTITION BY subject_id) AS newest FROM heart_rate_records)
  WHERE snapshot_ms = newest AND start_time IS NOT NULL AND start_zone_offset IS NOT NULL
  GROUP BY ALL
), firsts AS (
  SELECT subject_id, arg_min(seconds, start_time) AS seconds FROM offsets GROUP BY subject_id
), moved AS (
  SELECT cur.kind, cur.subject_id, cur.value, cur.t + 1000 * coalesce(o.seconds, f.seconds, 0) AS local_ms
  FROM cur ASOF LEFT JOIN offsets o ON cur.subject_id = o.subject_id AND cur.t >= o.start_time
  LEFT JOIN firsts f ON f.subject_id = cur.subject_id
), placed AS (
  SELECT *, isodow(make_timestamp(local_ms * 1000))::INTEGER AS weekday, hour(make_timestamp(local_ms * 1000))::INTEGER AS hour,
         make_timestamp(local_ms * 1000)::DATE AS day FROM moved
), dates AS (
  SELECT subject_id, weekday, count(DISTINCT day) AS n FROM placed WHERE kind = 'steps' GROUP BY ALL
)
SELECT subject_id, weekday, hour, sum(value) FILTER (kind = 'steps') / any_value(n) AS avg_steps,
       avg(value) FILTER (kind = 'bpm') AS avg_bpm
FROM placed LEFT JOIN dates USING (subject_id, weekday) GROUP BY subject_id, weekday, hour
