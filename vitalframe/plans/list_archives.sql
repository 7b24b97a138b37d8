-- Landed .zip archives with the person and snapshot named by their paths.
SELECT path,
       TRY_CAST(NULLIF(regexp_extract(path, '(^|/)subject_id=(-?[0-9]+)/', 2), '') AS BIGINT) AS subject_id,
       TRY_CAST(NULLIF(regexp_extract(path, '(^|/)snapshot_ms=(-?[0-9]+)/', 2), '') AS BIGINT) AS snapshot_ms,
       length, modification_time
FROM export_archives WHERE path LIKE '%.zip'
