-- Peak heart rate per workout and across the person's workouts.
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
  SELECT e.subject_id, e.row_id, max(s.beats_per_minute) AS peak_bpm, count(*) AS n_samples
  FROM cur_exercise_sessions e JOIN cur_heart_rate_samples s
    ON s.subject_id = e.subject_id AND s.epoch_millis BETWEEN e.start_time AND e.end_time
  WHERE s.beats_per_minute IS NOT NULL
  GROUP BY 1, 2
)
SELECT subject_id, row_id, peak_bpm, n_samples, max(peak_bpm) OVER (PARTITION BY subject_id) AS overall_peak_bpm
FROM p
