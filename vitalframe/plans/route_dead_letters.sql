-- Done, dead (five failures) or retry per archive path, with the latest error.
WITH a AS (SELECT * FROM object_log WHERE action IN ('load_ok', 'load_failed')),
g AS (
  SELECT path, bool_or(action = 'load_ok') AS any_ok,
         count(*) FILTER (WHERE action = 'load_failed') AS failures, max("at") AS last_attempt
  FROM a GROUP BY path
)
SELECT g.path,
       CASE WHEN any_ok THEN 'done' WHEN failures >= 5 THEN 'dead' ELSE 'retry' END AS state,
       failures,
       (SELECT f.error FROM a f WHERE f.path = g.path AND f.action = 'load_failed'
        ORDER BY f."at" DESC, f.log_id DESC LIMIT 1) AS last_error,
       last_attempt
FROM g
