SELECT Neighborhood, count(*) AS rows, median(ln(SalePrice + 1)) AS median_log_price,
       avg(ln(SalePrice + 1)) AS mean_log_price
FROM houses_train
WHERE Id > 0
GROUP BY Neighborhood
