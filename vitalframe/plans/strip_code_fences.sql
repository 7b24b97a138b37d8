-- SQL text inside each stored model reply: trimmed, inside the first fence, without a sql tag.
WITH t AS (
  SELECT question_id,
         regexp_replace(sql_reply, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS r
  FROM health_questions
),
p AS (SELECT question_id, r, split_part(r, '```', 2) AS piece FROM t)
SELECT question_id,
       CASE WHEN r IS NULL THEN NULL
            WHEN strpos(r, '```') > 0 THEN
              regexp_replace(CASE WHEN lower(substr(piece, 1, 3)) = 'sql' THEN substr(piece, 4) ELSE piece END,
                             '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')
            ELSE r END AS sql
FROM p
