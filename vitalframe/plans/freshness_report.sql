-- Freshness of each person's newest step record at 2026-04-01T00:00Z against 72 hours.
WITH subjects AS (
  SELECT subject_id FROM step_records
  UNION SELECT subject_id FROM heart_rate_records
  UNION SELECT subject_id FROM heart_rate_samples
  UNION SELECT subject_id FROM sleep_sessions
  UNION SELECT subject_id FROM sleep_stages
  UNION SELECT subject_id FROM exercise_sessions
  UNION SELECT subject_id FROM resting_heart_rates
  UNION SELECT subject_id FROM calorie_records
  UNION SELECT subject_id FROM health_questions
),
latest AS (
  SELECT s.subject_id, max(s.start_time) AS latest_record
  FROM step_records s JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records GROUP BY 1) l
    ON s.subject_id = l.subject_id AND s.snapshot_ms = l.m
  GROUP BY 1
)
SELECT p.subject_id,
       CASE WHEN l.latest_record IS NULL THEN 'empty'
            WHEN 1775001600000 - l.latest_record < 259200000 THEN 'fresh' ELSE 'stale' END AS status,
       l.latest_record,
       floor((1775001600000 - l.latest_record + 180000) / 360000) / 10 AS age_hours,
       CAST(72 AS INTEGER) AS threshold_hours
FROM subjects p LEFT JOIN latest l USING (subject_id)
WHERE p.subject_id IS NOT NULL
