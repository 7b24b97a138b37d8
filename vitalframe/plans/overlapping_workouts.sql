-- Pairs of a person's current workouts whose time ranges overlap.
WITH cur_exercise_sessions AS (
  SELECT DISTINCT t.* FROM exercise_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM exercise_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
),
v AS (SELECT * FROM cur_exercise_sessions WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time)
SELECT a.subject_id, a.row_id AS row_id_a, b.row_id AS row_id_b,
       least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time) AS overlap_ms,
       coalesce(a.exercise_type = b.exercise_type, false) AS same_type
FROM v a JOIN v b ON a.subject_id = b.subject_id AND a.row_id < b.row_id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
