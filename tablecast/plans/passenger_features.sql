-- The ten derived survival features of each record.
WITH p AS (
  SELECT *, CASE WHEN Age IS NULL OR isnan(Age) THEN 0 ELSE CAST(trunc(greatest(least(Age, 2147483647), -2147483648)) AS INTEGER) END AS Age2, CASE WHEN Fare IS NULL OR isnan(Fare) THEN 0 ELSE CAST(trunc(greatest(least(Fare, 2147483647), -2147483648)) AS INTEGER) END AS Fare2
  FROM passengers_train
)
SELECT PassengerId,
       Age2 < 16 AS child,
       Age2 >= 16 AND coalesce(Sex = 'male', false) AS male,
       Age2 >= 16 AND coalesce(Sex = 'female', false) AS female,
       Age2, Fare2,
       SibSp + Parch > 0 AS hasFamily,
       coalesce(CAST(Pclass AS VARCHAR) = '1', false) AS pClass1,
       coalesce(CAST(Pclass AS VARCHAR) = '2', false) AS pClass2,
       coalesce(Embarked = 'Q', false) AS embarkedQ,
       coalesce(Embarked = 'C', false) AS embarkedC
FROM p
