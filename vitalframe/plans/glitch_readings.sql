-- Implausible sensor values among current rows, per table and person.
SELECT 'heart_rate_samples' AS table_name, subject_id, count(beats_per_minute) AS readings,
       count(*) FILTER (WHERE beats_per_minute < 20 OR beats_per_minute > 250) AS glitch_readings
FROM (SELECT DISTINCT x.* FROM heart_rate_samples x JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_samples GROUP BY 1) l
      ON x.subject_id = l.subject_id AND x.snapshot_ms = l.m) GROUP BY subject_id
UNION ALL
SELECT 'resting_heart_rates' AS table_name, subject_id, count(beats_per_minute) AS readings,
       count(*) FILTER (WHERE beats_per_minute < 20 OR beats_per_minute > 250) AS glitch_readings
FROM (SELECT DISTINCT x.* FROM resting_heart_rates x JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM resting_heart_rates GROUP BY 1) l
      ON x.subject_id = l.subject_id AND x.snapshot_ms = l.m) GROUP BY subject_id
UNION ALL
SELECT 'step_records' AS table_name, subject_id, count(count) AS readings,
       count(*) FILTER (WHERE count < 0 OR count > 50000) AS glitch_readings
FROM (SELECT DISTINCT x.* FROM step_records x JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM step_records GROUP BY 1) l
      ON x.subject_id = l.subject_id AND x.snapshot_ms = l.m) GROUP BY subject_id
