-- Heart-rate samples inside each current workout of the same person, ends included.
WITH cur_heart_rate_samples AS (
  SELECT DISTINCT t.* FROM heart_rate_samples t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_samples GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_exercise_sessions AS (
  SELECT DISTINCT t.* FROM exercise_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM exercise_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT e.subject_id, e.row_id, e.exercise_type, s.epoch_millis, s.beats_per_minute
FROM cur_exercise_sessions e JOIN cur_heart_rate_samples s
  ON s.subject_id = e.subject_id AND s.epoch_millis BETWEEN e.start_time AND e.end_time
