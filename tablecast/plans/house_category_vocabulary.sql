-- Level counts and most-frequent-first indexes (ties by text) of every categorical column of real training rows.
WITH cells AS (
  SELECT "column", level
  FROM (SELECT CAST(MSSubClass AS VARCHAR) AS MSSubClass, "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition" FROM houses_train WHERE Id > 0)
  UNPIVOT (level FOR "column" IN ("MSSubClass", "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition"))
), counts AS (
  SELECT "column", level, count(*) AS "rows" FROM cells GROUP BY "column", level
)
SELECT "column", level, "rows",
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY "rows" DESC, level) - 1 AS INTEGER) AS idx
FROM counts
