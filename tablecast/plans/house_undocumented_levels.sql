-- Values of dictionary fields found in either house table that the dictionary does not list.
WITH train AS (
  SELECT "column", level
  FROM (SELECT CAST(MSSubClass AS VARCHAR) AS MSSubClass, "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition" FROM houses_train)
  UNPIVOT (level FOR "column" IN ("MSSubClass", "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition"))
), score AS (
  SELECT "column", level
  FROM (SELECT CAST(MSSubClass AS VARCHAR) AS MSSubClass, "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition" FROM houses_score)
  UNPIVOT (level FOR "column" IN ("MSSubClass", "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition"))
), counts AS (
  SELECT coalesce(t."column", s."column") AS "column", coalesce(t.level, s.level) AS level,
         coalesce(t.n, 0) AS train_rows, coalesce(s.n, 0) AS score_rows
  FROM (SELECT "column", level, count(*) AS n FROM train GROUP BY 1, 2) t
  FULL OUTER JOIN (SELECT "column", level, count(*) AS n FROM score GROUP BY 1, 2) s
    ON t."column" = s."column" AND t.level = s.level
)
SELECT "column", level, CAST(train_rows AS BIGINT) AS train_rows, CAST(score_rows AS BIGINT) AS score_rows
FROM counts c
WHERE "column" IN (SELECT field FROM house_codes)
  AND NOT EXISTS (SELECT 1 FROM house_codes d WHERE d.field = c."column" AND d.code = c.level)
