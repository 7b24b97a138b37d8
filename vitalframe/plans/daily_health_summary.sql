-- One dashboard row per person and day across steps, heart rate, resting heart rate, sleep and calories.
WITH cur_step_records AS (
  SELECT DISTINCT t.* FROM step_records t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_heart_rate_samples AS (
  SELECT DISTINCT t.* FROM heart_rate_samples t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_samples GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_resting_heart_rates AS (
  SELECT DISTINCT t.* FROM resting_heart_rates t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM resting_heart_rates GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_sleep_sessions AS (
  SELECT DISTINCT t.* FROM sleep_sessions t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM sleep_sessions GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_calorie_records AS (
  SELECT DISTINCT t.* FROM calorie_records t
  JOIN (SELECT subject_id, source_table, max(snapshot_ms) AS m FROM calorie_records
        GROUP BY subject_id, source_table) l
    ON t.subject_id = l.subject_id AND t.source_table = l.source_table AND t.snapshot_ms = l.m
),
cal AS (
  SELECT subject_id, start_time,
         CASE WHEN source_table = 'total_calories_burned_record_table' THEN energy END AS total_value,
         CASE WHEN source_table = 'active_calories_burned_record_table'
              THEN coalesce(active_calories_burned, energy) END AS active_value
  FROM cur_calorie_records
),
st AS (SELECT subject_id, (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER)) AS day, CAST(sum(count) AS BIGINT) AS steps
       FROM cur_step_records WHERE start_time IS NOT NULL GROUP BY 1, 2),
hr AS (SELECT subject_id, (DATE '1970-01-01' + CAST(floor(epoch_millis / 86400000.0) AS INTEGER)) AS day, avg(beats_per_minute) AS avg_bpm
       FROM cur_heart_rate_samples WHERE epoch_millis IS NOT NULL GROUP BY 1, 2),
rh AS (SELECT subject_id, (DATE '1970-01-01' + CAST(floor(time / 86400000.0) AS INTEGER)) AS day, avg(beats_per_minute) AS resting_bpm
       FROM cur_resting_heart_rates WHERE time IS NOT NULL GROUP BY 1, 2),
sl AS (SELECT subject_id, (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER)) AS day,
              sum(CASE WHEN end_time IS NOT NULL THEN (end_time - start_time) / 3600000.0 END) AS sleep_hours
       FROM cur_sleep_sessions WHERE start_time IS NOT NULL GROUP BY 1, 2),
ca AS (SELECT subject_id, (DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER)) AS day, sum(total_value) AS total_kcal, sum(active_value) AS active_kcal
       FROM cal WHERE start_time IS NOT NULL GROUP BY 1, 2),
k AS (SELECT subject_id, day FROM st UNION SELECT subject_id, day FROM hr UNION SELECT subject_id, day FROM rh
      UNION SELECT subject_id, day FROM sl UNION SELECT subject_id, day FROM ca)
SELECT k.subject_id, k.day, st.steps, hr.avg_bpm, rh.resting_bpm, sl.sleep_hours, ca.total_kcal, ca.active_kcal
FROM k
LEFT JOIN st USING (subject_id, day) LEFT JOIN hr USING (subject_id, day) LEFT JOIN rh USING (subject_id, day)
LEFT JOIN sl USING (subject_id, day) LEFT JOIN ca USING (subject_id, day)
