-- Heart-rate sample summary per person and UTC day.
WITH cur_heart_rate_samples AS (
  SELECT DISTINCT t.* FROM heart_rate_samples t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_samples GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT subject_id, (DATE '1970-01-01' + CAST(floor(epoch_millis / 86400000.0) AS INTEGER)) AS day, count(beats_per_minute) AS n,
       min(beats_per_minute) AS min_bpm, avg(beats_per_minute) AS avg_bpm, max(beats_per_minute) AS max_bpm
FROM cur_heart_rate_samples WHERE epoch_millis IS NOT NULL
GROUP BY 1, 2
