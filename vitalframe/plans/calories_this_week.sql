-- Total and active kcal this week, side by side.
WITH cur_calorie_records AS (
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
)
SELECT subject_id, sum(total_value) AS total_kcal, sum(active_value) AS active_kcal
FROM cal
WHERE start_time >= 1774396800000 AND start_time < 1775088000000
  AND (total_value IS NOT NULL OR active_value IS NOT NULL)
GROUP BY 1
