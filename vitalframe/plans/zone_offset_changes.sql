-- Heart-rate records at which a person's time-zone offset differs from the previous record's.
WITH cur AS (
  SELECT DISTINCT t.* FROM heart_rate_records t
  JOIN (SELECT subject_id, max(snapshot_ms) AS m FROM heart_rate_records GROUP BY 1) l
    ON t.subject_id = l.subject_id AND t.snapshot_ms = l.m
),
r AS (
  SELECT subject_id, start_time, start_zone_offset AS o,
         lag(start_zone_offset) OVER (PARTITION BY subject_id ORDER BY start_time, row_id) AS p
  FROM cur WHERE start_time IS NOT NULL AND start_zone_offset IS NOT NULL
)
SELECT subject_id, start_time AS change_time, p AS offset_before, o AS offset_after
FROM r WHERE p IS NOT NULL AND p <> o
