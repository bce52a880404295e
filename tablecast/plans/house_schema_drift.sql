-- Columns whose type differs between the training and scoring house tables.
WITH t AS (
  SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'houses_train'
), s AS (
  SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'houses_score'
), j AS (
  SELECT coalesce(t.column_name, s.column_name) AS "column", t.data_type AS tt, s.data_type AS st
  FROM t FULL OUTER JOIN s ON t.column_name = s.column_name
)
SELECT "column",
       CASE tt WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
               WHEN 'DOUBLE' THEN 'double' ELSE lower(tt) END AS train_type,
       CASE st WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
               WHEN 'DOUBLE' THEN 'double' ELSE lower(st) END AS score_type
FROM j
WHERE tt IS DISTINCT FROM st
