-- The price job's label: ln(SalePrice + 1), NULL when not positive.
SELECT Id, SalePrice, CASE WHEN SalePrice + 1 > 0 THEN ln(SalePrice + 1) END AS SalePriceLog
FROM houses_train
