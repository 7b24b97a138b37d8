-- Current heart-rate samples with their current parent record.
WITH cur_heart_rate_records AS (
  SELECT DISTINCT t.* FROM heart_rate_records t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_records GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
), cur_heart_rate_samples AS (
  SELECT DISTINCT t.* FROM heart_rate_samples t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_samples GROUP BY subject_id) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
)
SELECT s.subject_id, r.row_id, r.start_time, r.end_time, r.start_zone_offset, s.beats_per_minute, s.epoch_millis
FROM cur_heart_rate_samples s JOIN cur_heart_rate_records r
  ON s.subject_id = r.subject_id AND s.parent_key = r.row_id
