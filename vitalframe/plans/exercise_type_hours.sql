-- Sessions and hours per person and exercise type code.
WITH cur_exercise_sessions AS (
  SELECT DISTINCT t.* FROM exercise_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM exercise_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT subject_id, exercise_type, count(*) AS sessions, sum((end_time - start_time) / 3600000.0) AS hours
FROM cur_exercise_sessions WHERE start_time IS NOT NULL AND end_time IS NOT NULL
GROUP BY 1, 2
