-- Every current workout with its hours and heart-rate samples.
WITH cur_heart_rate_samples AS (
  SELECT DISTINCT t.* FROM heart_rate_samples t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_samples GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_exercise_sessions AS (
  SELECT DISTINCT t.* FROM exercise_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM exercise_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
),
p AS (
  SELECT e.subject_id, e.row_id, count(*) AS n, avg(s.beats_per_minute) AS avg_bpm, max(s.beats_per_minute) AS peak_bpm
  FROM cur_exercise_sessions e JOIN cur_heart_rate_samples s
    ON s.subject_id = e.subject_id AND s.epoch_millis BETWEEN e.start_time AND e.end_time
  WHERE s.beats_per_minute IS NOT NULL
  GROUP BY 1, 2
)
SELECT e.subject_id, e.row_id, e.exercise_type, e.start_time, (e.end_time - e.start_time) / 3600000.0 AS hours,
       coalesce(p.n, 0) AS n_samples, p.avg_bpm, p.peak_bpm
FROM cur_exercise_sessions e LEFT JOIN p ON p.subject_id = e.subject_id AND p.row_id = e.row_id
