-- The 32 numeric house inputs as strict integers: optional sign and ASCII digits, else 0.
SELECT Id,
       coalesce(CASE WHEN regexp_full_match(CAST("LotFrontage" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("LotFrontage" AS VARCHAR) AS INTEGER) END, 0) AS "LotFrontage_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("LotArea" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("LotArea" AS VARCHAR) AS INTEGER) END, 0) AS "LotArea_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("YearBuilt" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("YearBuilt" AS VARCHAR) AS INTEGER) END, 0) AS "YearBuilt_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("MasVnrArea" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("MasVnrArea" AS VARCHAR) AS INTEGER) END, 0) AS "MasVnrArea_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("BsmtFinSF1" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("BsmtFinSF1" AS VARCHAR) AS INTEGER) END, 0) AS "BsmtFinSF1_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("BsmtFinSF2" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("BsmtFinSF2" AS VARCHAR) AS INTEGER) END, 0) AS "BsmtFinSF2_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("BsmtUnfSF" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("BsmtUnfSF" AS VARCHAR) AS INTEGER) END, 0) AS "BsmtUnfSF_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("TotalBsmtSF" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("TotalBsmtSF" AS VARCHAR) AS INTEGER) END, 0) AS "TotalBsmtSF_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("FirstFlrSF" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("FirstFlrSF" AS VARCHAR) AS INTEGER) END, 0) AS "FirstFlrSF_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("SecondFlrSF" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("SecondFlrSF" AS VARCHAR) AS INTEGER) END, 0) AS "SecondFlrSF_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("LowQualFinSF" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("LowQualFinSF" AS VARCHAR) AS INTEGER) END, 0) AS "LowQualFinSF_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("GrLivArea" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("GrLivArea" AS VARCHAR) AS INTEGER) END, 0) AS "GrLivArea_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("BsmtFullBath" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("BsmtFullBath" AS VARCHAR) AS INTEGER) END, 0) AS "BsmtFullBath_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("BsmtHalfBath" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("BsmtHalfBath" AS VARCHAR) AS INTEGER) END, 0) AS "BsmtHalfBath_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("FullBath" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("FullBath" AS VARCHAR) AS INTEGER) END, 0) AS "FullBath_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("HalfBath" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("HalfBath" AS VARCHAR) AS INTEGER) END, 0) AS "HalfBath_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("BedroomAbvGr" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("BedroomAbvGr" AS VARCHAR) AS INTEGER) END, 0) AS "BedroomAbvGr_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("KitchenAbvGr" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("KitchenAbvGr" AS VARCHAR) AS INTEGER) END, 0) AS "KitchenAbvGr_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("TotRmsAbvGrd" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("TotRmsAbvGrd" AS VARCHAR) AS INTEGER) END, 0) AS "TotRmsAbvGrd_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("Fireplaces" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("Fireplaces" AS VARCHAR) AS INTEGER) END, 0) AS "Fireplaces_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("GarageYrBlt" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("GarageYrBlt" AS VARCHAR) AS INTEGER) END, 0) AS "GarageYrBlt_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("GarageCars" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("GarageCars" AS VARCHAR) AS INTEGER) END, 0) AS "GarageCars_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("GarageArea" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("GarageArea" AS VARCHAR) AS INTEGER) END, 0) AS "GarageArea_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("WoodDeckSF" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("WoodDeckSF" AS VARCHAR) AS INTEGER) END, 0) AS "WoodDeckSF_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("OpenPorchSF" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("OpenPorchSF" AS VARCHAR) AS INTEGER) END, 0) AS "OpenPorchSF_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("EnclosedPorch" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("EnclosedPorch" AS VARCHAR) AS INTEGER) END, 0) AS "EnclosedPorch_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("ThreeSsnPorch" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("ThreeSsnPorch" AS VARCHAR) AS INTEGER) END, 0) AS "ThreeSsnPorch_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("ScreenPorch" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("ScreenPorch" AS VARCHAR) AS INTEGER) END, 0) AS "ScreenPorch_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("PoolArea" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("PoolArea" AS VARCHAR) AS INTEGER) END, 0) AS "PoolArea_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("MoSold" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("MoSold" AS VARCHAR) AS INTEGER) END, 0) AS "MoSold_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("YrSold" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("YrSold" AS VARCHAR) AS INTEGER) END, 0) AS "YrSold_INT",
       coalesce(CASE WHEN regexp_full_match(CAST("MiscVal" AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST(CAST("MiscVal" AS VARCHAR) AS INTEGER) END, 0) AS "MiscVal_INT"
FROM houses_score
