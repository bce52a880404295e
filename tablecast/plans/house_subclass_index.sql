-- Dwelling-subclass vocabulary of real training rows, most frequent first, ties by code text.
WITH c AS (
  SELECT MSSubClass, count(*) AS "rows"
  FROM houses_train
  WHERE Id > 0 AND MSSubClass IS NOT NULL
  GROUP BY MSSubClass
)
SELECT MSSubClass, "rows",
       CAST(row_number() OVER (ORDER BY "rows" DESC, CAST(MSSubClass AS VARCHAR)) - 1 AS INTEGER) AS idx
FROM c
