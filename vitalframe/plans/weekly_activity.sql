-- Steps, active kcal, workout hours and sleep hours per person and ISO week.
WITH active AS (
  SELECT * FROM calorie_records WHERE source_table = 'active_calories_burned_record_table'),
latest AS (
  SELECT DISTINCT subject_id, start_time, 'steps' AS kind, row_id, count::DOUBLE AS value FROM step_records t
  WHERE snapshot_ms = (SELECT max(snapshot_ms) FROM step_records m WHERE m.subject_id = t.subject_id)
  UNION ALL
  SELECT DISTINCT subject_id, start_time, 'kcal', row_id, coalesce(active_calories_burned, energy) FROM active t
  WHERE snapshot_ms = (SELECT max(snapshot_ms) FROM active m WHERE m.subject_id = t.subject_id)
  UNION ALL
  SELECT DISTINCT subject_id, start_time, 'workout', row_id, (end_time - start_time) / 3600000.0 FROM exercise_sessions t
  WHERE snapshot_ms = (SELECT max(snapshot_ms) FROM exercise_sessions m WHERE m.subject_id = t.subject_id)
  UNION ALL
  SELECT DISTINCT subject_id, start_time, 'sleep', row_id, (end_time - start_time) / 3600000.0 FROM sleep_sessions t
  WHERE snapshot_ms = (SELECT max(snapshot_ms) FROM sleep_sessions m WHERE m.subject_id = t.subject_id))
SELECT subject_id, date_trunc('week', epoch_ms(start_time))::DATE AS week_start,
       (sum(value) FILTER (kind = 'steps'))::BIGINT AS steps,
       sum(value) FILTER (kind = 'kcal') AS active_kcal,
       sum(value) FILTER (kind = 'workout') AS workout_hours,
       sum(value) FILTER (kind = 'sleep') AS sleep_hours
FROM latest WHERE start_time IS NOT NULL
GROUP BY ALL
