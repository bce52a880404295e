-- Categorical values of real scoring rows that no real training row holds.
WITH train AS (
  SELECT "column", level
  FROM (SELECT CAST(MSSubClass AS VARCHAR) AS MSSubClass, "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition" FROM houses_train WHERE Id > 0)
  UNPIVOT (level FOR "column" IN ("MSSubClass", "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition"))
), score AS (
  SELECT "column", level
  FROM (SELECT CAST(MSSubClass AS VARCHAR) AS MSSubClass, "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition" FROM houses_score WHERE Id > 0)
  UNPIVOT (level FOR "column" IN ("MSSubClass", "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition"))
)
SELECT s."column", s.level, count(*) AS score_rows
FROM score s
WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t."column" = s."column" AND t.level = s.level)
GROUP BY s."column", s.level
