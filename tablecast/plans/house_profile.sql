-- Typed summary of every training-house column: count, mean, sample deviation, extremes.
WITH meta("column", position, data_type) AS (
  VALUES
    ('Id', 1, 'bigint'),
    ('MSSubClass', 2, 'int'),
    ('MSZoning', 3, 'string'),
    ('LotFrontage', 4, 'string'),
    ('LotArea', 5, 'int'),
    ('Street', 6, 'string'),
    ('Alley', 7, 'string'),
    ('LotShape', 8, 'string'),
    ('Neighborhood', 9, 'string'),
    ('BldgType', 10, 'string'),
    ('HouseStyle', 11, 'string'),
    ('OverallQual', 12, 'int'),
    ('OverallCond', 13, 'int'),
    ('YearBuilt', 14, 'int'),
    ('YearRemodAdd', 15, 'int'),
    ('RoofStyle', 16, 'string'),
    ('Exterior1st', 17, 'string'),
    ('MasVnrType', 18, 'string'),
    ('MasVnrArea', 19, 'string'),
    ('ExterQual', 20, 'string'),
    ('Foundation', 21, 'string'),
    ('BsmtQual', 22, 'string'),
    ('BsmtFinSF1', 23, 'int'),
    ('BsmtFinSF2', 24, 'int'),
    ('BsmtUnfSF', 25, 'int'),
    ('TotalBsmtSF', 26, 'int'),
    ('Heating', 27, 'string'),
    ('CentralAir', 28, 'string'),
    ('FirstFlrSF', 29, 'int'),
    ('SecondFlrSF', 30, 'int'),
    ('LowQualFinSF', 31, 'int'),
    ('GrLivArea', 32, 'int'),
    ('BsmtFullBath', 33, 'int'),
    ('BsmtHalfBath', 34, 'int'),
    ('FullBath', 35, 'int'),
    ('HalfBath', 36, 'int'),
    ('BedroomAbvGr', 37, 'int'),
    ('KitchenAbvGr', 38, 'int'),
    ('KitchenQual', 39, 'string'),
    ('TotRmsAbvGrd', 40, 'int'),
    ('Fireplaces', 41, 'int'),
    ('FireplaceQu', 42, 'string'),
    ('GarageType', 43, 'string'),
    ('GarageYrBlt', 44, 'string'),
    ('GarageCars', 45, 'int'),
    ('GarageArea', 46, 'int'),
    ('PavedDrive', 47, 'string'),
    ('WoodDeckSF', 48, 'int'),
    ('OpenPorchSF', 49, 'int'),
    ('EnclosedPorch', 50, 'int'),
    ('ThreeSsnPorch', 51, 'int'),
    ('ScreenPorch', 52, 'int'),
    ('PoolArea', 53, 'int'),
    ('PoolQC', 54, 'string'),
    ('Fence', 55, 'string'),
    ('MiscFeature', 56, 'string'),
    ('MiscVal', 57, 'int'),
    ('MoSold', 58, 'int'),
    ('YrSold', 59, 'int'),
    ('SaleType', 60, 'string'),
    ('SaleCondition', 61, 'string'),
    ('SalePrice', 62, 'bigint')
)
, num AS (
  SELECT "column", count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS stddev,
         min(v) AS min_value, max(v) AS max_value
  FROM (SELECT CAST("Id" AS DOUBLE) AS "Id", CAST("MSSubClass" AS DOUBLE) AS "MSSubClass", CAST("LotArea" AS DOUBLE) AS "LotArea", CAST("OverallQual" AS DOUBLE) AS "OverallQual", CAST("OverallCond" AS DOUBLE) AS "OverallCond", CAST("YearBuilt" AS DOUBLE) AS "YearBuilt", CAST("YearRemodAdd" AS DOUBLE) AS "YearRemodAdd", CAST("BsmtFinSF1" AS DOUBLE) AS "BsmtFinSF1", CAST("BsmtFinSF2" AS DOUBLE) AS "BsmtFinSF2", CAST("BsmtUnfSF" AS DOUBLE) AS "BsmtUnfSF", CAST("TotalBsmtSF" AS DOUBLE) AS "TotalBsmtSF", CAST("FirstFlrSF" AS DOUBLE) AS "FirstFlrSF", CAST("SecondFlrSF" AS DOUBLE) AS "SecondFlrSF", CAST("LowQualFinSF" AS DOUBLE) AS "LowQualFinSF", CAST("GrLivArea" AS DOUBLE) AS "GrLivArea", CAST("BsmtFullBath" AS DOUBLE) AS "BsmtFullBath", CAST("BsmtHalfBath" AS DOUBLE) AS "BsmtHalfBath", CAST("FullBath" AS DOUBLE) AS "FullBath", CAST("HalfBath" AS DOUBLE) AS "HalfBath", CAST("BedroomAbvGr" AS DOUBLE) AS "BedroomAbvGr", CAST("KitchenAbvGr" AS DOUBLE) AS "KitchenAbvGr", CAST("TotRmsAbvGrd" AS DOUBLE) AS "TotRmsAbvGrd", CAST("Fireplaces" AS DOUBLE) AS "Fireplaces", CAST("GarageCars" AS DOUBLE) AS "GarageCars", CAST("GarageArea" AS DOUBLE) AS "GarageArea", CAST("WoodDeckSF" AS DOUBLE) AS "WoodDeckSF", CAST("OpenPorchSF" AS DOUBLE) AS "OpenPorchSF", CAST("EnclosedPorch" AS DOUBLE) AS "EnclosedPorch", CAST("ThreeSsnPorch" AS DOUBLE) AS "ThreeSsnPorch", CAST("ScreenPorch" AS DOUBLE) AS "ScreenPorch", CAST("PoolArea" AS DOUBLE) AS "PoolArea", CAST("MiscVal" AS DOUBLE) AS "MiscVal", CAST("MoSold" AS DOUBLE) AS "MoSold", CAST("YrSold" AS DOUBLE) AS "YrSold", CAST("SalePrice" AS DOUBLE) AS "SalePrice" FROM houses_train)
  UNPIVOT INCLUDE NULLS (v FOR "column" IN ("Id", "MSSubClass", "LotArea", "OverallQual", "OverallCond", "YearBuilt", "YearRemodAdd", "BsmtFinSF1", "BsmtFinSF2", "BsmtUnfSF", "TotalBsmtSF", "FirstFlrSF", "SecondFlrSF", "LowQualFinSF", "GrLivArea", "BsmtFullBath", "BsmtHalfBath", "FullBath", "HalfBath", "BedroomAbvGr", "KitchenAbvGr", "TotRmsAbvGrd", "Fireplaces", "GarageCars", "GarageArea", "WoodDeckSF", "OpenPorchSF", "EnclosedPorch", "ThreeSsnPorch", "ScreenPorch", "PoolArea", "MiscVal", "MoSold", "YrSold", "SalePrice"))
  GROUP BY "column"
)
, txt AS (
  SELECT "column", count(v) AS non_null, min(v) AS min_text, max(v) AS max_text
  FROM (SELECT "MSZoning", "LotFrontage", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "MasVnrArea", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "GarageYrBlt", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition" FROM houses_train)
  UNPIVOT INCLUDE NULLS (v FOR "column" IN ("MSZoning", "LotFrontage", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "MasVnrType", "MasVnrArea", "ExterQual", "Foundation", "BsmtQual", "Heating", "CentralAir", "KitchenQual", "FireplaceQu", "GarageType", "GarageYrBlt", "PavedDrive", "PoolQC", "Fence", "MiscFeature", "SaleType", "SaleCondition"))
  GROUP BY "column"
)
SELECT m."column", m.position, m.data_type,
       CAST(coalesce(n.non_null, t.non_null, 0) AS BIGINT) AS non_null,
       n.mean, n.stddev, n.min_value, n.max_value, t.min_text, t.max_text
FROM meta m
LEFT JOIN num n ON n."column" = m."column"
LEFT JOIN txt t ON t."column" = m."column"
