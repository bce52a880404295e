-- Rows, distinct rows and status of every training sale.
SELECT Id, CAST(sum(copies) AS BIGINT) AS "rows", count(*) AS versions,
       CASE WHEN Id <= 0 THEN 'mock' WHEN count(*) > 1 THEN 'conflict' ELSE 'clean' END AS status
FROM (SELECT *, count(*) AS copies FROM houses_train GROUP BY ALL)
GROUP BY Id
