-- Days with a resting heart rate at least 5 above the mean of the 30 dates before.
WITH readings AS (
  SELECT DISTINCT * FROM resting_heart_rates t
  WHERE snapshot_ms = (SELECT max(snapshot_ms) FROM resting_heart_rates m WHERE m.subject_id = t.subject_id)),
dated AS (
  SELECT subject_id, epoch_ms(time)::DATE AS day, beats_per_minute AS bpm FROM readings
  WHERE time IS NOT NULL AND beats_per_minute IS NOT NULL),
days AS (SELECT subject_id, day, sum(bpm) AS total, count(*) AS n FROM dated GROUP BY ALL),
compared AS (
  SELECT d.subject_id, d.day, d.total, d.n, sum(b.bpm) AS base_total, count(*) AS base_n
  FROM days d JOIN dated b ON b.subject_id = d.subject_id AND b.day BETWEEN d.day - 30 AND d.day - 1
  GROUP BY ALL HAVING count(DISTINCT b.day) >= 7)
SELECT subject_id, day, total / n AS avg_bpm, base_total / base_n AS baseline_bpm,
       total / n - base_total / base_n AS rise_bpm
FROM compared WHERE total * base_n - base_total * n >= 5 * n * base_n
