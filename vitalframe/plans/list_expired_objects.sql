-- Created objects at least their zone's retention old at 2026-04-01T00:00Z.
WITH c AS (
  SELECT log_id, path, "zone", "at",
         epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us("at") AS age_us,
         CASE "zone" WHEN 'raw' THEN 90 WHEN 'parquet' THEN 30 WHEN 'dead_letter' THEN 7 END AS keep_days
  FROM object_log WHERE action = 'created'
)
SELECT log_id, path, "zone", "at", CAST(floor(age_us / 86400000000.0) AS BIGINT) AS age_days
FROM c WHERE keep_days IS NOT NULL AND age_us >= keep_days * 86400000000
