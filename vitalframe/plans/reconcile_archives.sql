-- Landed archives against the storage log.
WITH p AS (
  SELECT path FROM export_archives WHERE path LIKE '%.zip'
  UNION SELECT path FROM object_log WHERE "zone" = 'raw' AND path LIKE '%.zip'
),
f AS (
  SELECT p.path,
         EXISTS (SELECT 1 FROM export_archives a WHERE a.path = p.path) AS landed,
         EXISTS (SELECT 1 FROM export_archives a WHERE a.path = p.path AND a.length = 0) AS zero_bytes,
         EXISTS (SELECT 1 FROM object_log o WHERE o.path = p.path AND o.action = 'created' AND o."zone" = 'raw') AS logged,
         EXISTS (SELECT 1 FROM object_log o WHERE o.path = p.path AND o.action = 'load_ok') AS loaded_ok
  FROM p
)
SELECT path, landed, zero_bytes, logged, loaded_ok,
       CASE WHEN NOT landed THEN 'not_landed' WHEN NOT logged THEN 'not_logged'
            WHEN zero_bytes THEN 'empty_file' WHEN NOT loaded_ok THEN 'never_loaded' END AS problem
FROM f
