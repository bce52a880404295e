-- Per table and numeric input: NULLs, 'NA' texts, other unparsable texts, and zeros after strict coercion.
WITH cells AS (
  SELECT 'houses_train' AS "table", "column", v
  FROM (SELECT CAST("LotFrontage" AS VARCHAR) AS "LotFrontage", CAST("LotArea" AS VARCHAR) AS "LotArea", CAST("YearBuilt" AS VARCHAR) AS "YearBuilt", CAST("MasVnrArea" AS VARCHAR) AS "MasVnrArea", CAST("BsmtFinSF1" AS VARCHAR) AS "BsmtFinSF1", CAST("BsmtFinSF2" AS VARCHAR) AS "BsmtFinSF2", CAST("BsmtUnfSF" AS VARCHAR) AS "BsmtUnfSF", CAST("TotalBsmtSF" AS VARCHAR) AS "TotalBsmtSF", CAST("FirstFlrSF" AS VARCHAR) AS "FirstFlrSF", CAST("SecondFlrSF" AS VARCHAR) AS "SecondFlrSF", CAST("LowQualFinSF" AS VARCHAR) AS "LowQualFinSF", CAST("GrLivArea" AS VARCHAR) AS "GrLivArea", CAST("BsmtFullBath" AS VARCHAR) AS "BsmtFullBath", CAST("BsmtHalfBath" AS VARCHAR) AS "BsmtHalfBath", CAST("FullBath" AS VARCHAR) AS "FullBath", CAST("HalfBath" AS VARCHAR) AS "HalfBath", CAST("BedroomAbvGr" AS VARCHAR) AS "BedroomAbvGr", CAST("KitchenAbvGr" AS VARCHAR) AS "KitchenAbvGr", CAST("TotRmsAbvGrd" AS VARCHAR) AS "TotRmsAbvGrd", CAST("Fireplaces" AS VARCHAR) AS "Fireplaces", CAST("GarageYrBlt" AS VARCHAR) AS "GarageYrBlt", CAST("GarageCars" AS VARCHAR) AS "GarageCars", CAST("GarageArea" AS VARCHAR) AS "GarageArea", CAST("WoodDeckSF" AS VARCHAR) AS "WoodDeckSF", CAST("OpenPorchSF" AS VARCHAR) AS "OpenPorchSF", CAST("EnclosedPorch" AS VARCHAR) AS "EnclosedPorch", CAST("ThreeSsnPorch" AS VARCHAR) AS "ThreeSsnPorch", CAST("ScreenPorch" AS VARCHAR) AS "ScreenPorch", CAST("PoolArea" AS VARCHAR) AS "PoolArea", CAST("MoSold" AS VARCHAR) AS "MoSold", CAST("YrSold" AS VARCHAR) AS "YrSold", CAST("MiscVal" AS VARCHAR) AS "MiscVal" FROM houses_train)
  UNPIVOT INCLUDE NULLS (v FOR "column" IN ("LotFrontage", "LotArea", "YearBuilt", "MasVnrArea", "BsmtFinSF1", "BsmtFinSF2", "BsmtUnfSF", "TotalBsmtSF", "FirstFlrSF", "SecondFlrSF", "LowQualFinSF", "GrLivArea", "BsmtFullBath", "BsmtHalfBath", "FullBath", "HalfBath", "BedroomAbvGr", "KitchenAbvGr", "TotRmsAbvGrd", "Fireplaces", "GarageYrBlt", "GarageCars", "GarageArea", "WoodDeckSF", "OpenPorchSF", "EnclosedPorch", "ThreeSsnPorch", "ScreenPorch", "PoolArea", "MoSold", "YrSold", "MiscVal"))
  UNION ALL
  SELECT 'houses_score' AS "table", "column", v
  FROM (SELECT CAST("LotFrontage" AS VARCHAR) AS "LotFrontage", CAST("LotArea" AS VARCHAR) AS "LotArea", CAST("YearBuilt" AS VARCHAR) AS "YearBuilt", CAST("MasVnrArea" AS VARCHAR) AS "MasVnrArea", CAST("BsmtFinSF1" AS VARCHAR) AS "BsmtFinSF1", CAST("BsmtFinSF2" AS VARCHAR) AS "BsmtFinSF2", CAST("BsmtUnfSF" AS VARCHAR) AS "BsmtUnfSF", CAST("TotalBsmtSF" AS VARCHAR) AS "TotalBsmtSF", CAST("FirstFlrSF" AS VARCHAR) AS "FirstFlrSF", CAST("SecondFlrSF" AS VARCHAR) AS "SecondFlrSF", CAST("LowQualFinSF" AS VARCHAR) AS "LowQualFinSF", CAST("GrLivArea" AS VARCHAR) AS "GrLivArea", CAST("BsmtFullBath" AS VARCHAR) AS "BsmtFullBath", CAST("BsmtHalfBath" AS VARCHAR) AS "BsmtHalfBath", CAST("FullBath" AS VARCHAR) AS "FullBath", CAST("HalfBath" AS VARCHAR) AS "HalfBath", CAST("BedroomAbvGr" AS VARCHAR) AS "BedroomAbvGr", CAST("KitchenAbvGr" AS VARCHAR) AS "KitchenAbvGr", CAST("TotRmsAbvGrd" AS VARCHAR) AS "TotRmsAbvGrd", CAST("Fireplaces" AS VARCHAR) AS "Fireplaces", CAST("GarageYrBlt" AS VARCHAR) AS "GarageYrBlt", CAST("GarageCars" AS VARCHAR) AS "GarageCars", CAST("GarageArea" AS VARCHAR) AS "GarageArea", CAST("WoodDeckSF" AS VARCHAR) AS "WoodDeckSF", CAST("OpenPorchSF" AS VARCHAR) AS "OpenPorchSF", CAST("EnclosedPorch" AS VARCHAR) AS "EnclosedPorch", CAST("ThreeSsnPorch" AS VARCHAR) AS "ThreeSsnPorch", CAST("ScreenPorch" AS VARCHAR) AS "ScreenPorch", CAST("PoolArea" AS VARCHAR) AS "PoolArea", CAST("MoSold" AS VARCHAR) AS "MoSold", CAST("YrSold" AS VARCHAR) AS "YrSold", CAST("MiscVal" AS VARCHAR) AS "MiscVal" FROM houses_score)
  UNPIVOT INCLUDE NULLS (v FOR "column" IN ("LotFrontage", "LotArea", "YearBuilt", "MasVnrArea", "BsmtFinSF1", "BsmtFinSF2", "BsmtUnfSF", "TotalBsmtSF", "FirstFlrSF", "SecondFlrSF", "LowQualFinSF", "GrLivArea", "BsmtFullBath", "BsmtHalfBath", "FullBath", "HalfBath", "BedroomAbvGr", "KitchenAbvGr", "TotRmsAbvGrd", "Fireplaces", "GarageYrBlt", "GarageCars", "GarageArea", "WoodDeckSF", "OpenPorchSF", "EnclosedPorch", "ThreeSsnPorch", "ScreenPorch", "PoolArea", "MoSold", "YrSold", "MiscVal"))
), parsed AS (
  SELECT "table", "column", v,
         CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS INTEGER) END AS x
  FROM cells
)
SELECT "table", "column",
       count(*) AS "rows",
       CAST(count_if(v IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(v = 'NA') AS BIGINT) AS na,
       CAST(count_if(v IS NOT NULL AND v <> 'NA' AND x IS NULL) AS BIGINT) AS unparsed,
       CAST(count_if(coalesce(x, 0) = 0) AS BIGINT) AS zeros
FROM parsed
GROUP BY "table", "column"
