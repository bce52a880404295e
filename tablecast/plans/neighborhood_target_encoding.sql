-- Mean log price of each house's neighbourhood, for training houses over the other two folds.
WITH priced AS (SELECT Neighborhood, Id % 3 AS fold, ln(SalePrice + 1) AS price FROM houses_train WHERE Id > 0 AND SalePrice > -1),
houses AS (
    SELECT 'houses_train' AS "table", Id, Neighborhood, Id % 3 AS fold FROM houses_train WHERE Id > 0
    UNION ALL
    SELECT 'houses_score', Id, Neighborhood, -1 FROM houses_score WHERE Id > 0
),
keys AS (SELECT DISTINCT Neighborhood, fold FROM houses),
means AS (
    SELECT k.Neighborhood, k.fold,
           coalesce(avg(p.price) FILTER (WHERE p.Neighborhood IS NOT DISTINCT FROM k.Neighborhood), avg(p.price)) AS encoding
    FROM keys k LEFT JOIN priced p ON p.fold <> k.fold
    GROUP BY k.Neighborhood, k.fold
)
SELECT h."table", h.Id, h.Neighborhood, m.encoding
FROM houses h JOIN means m ON m.Neighborhood IS NOT DISTINCT FROM h.Neighborhood AND m.fold = h.fold
