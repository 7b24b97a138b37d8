-- Questions with Unicode white space trimmed; blank or absent ones are not accepted.
WITH t AS (
  SELECT question_id, subject_id,
         regexp_replace(question, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS question
  FROM health_questions
)
SELECT question_id, subject_id, question, coalesce(length(question) > 0, false) AS accepted FROM t
