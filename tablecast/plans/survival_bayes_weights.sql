-- Multinomial naive Bayes (smoothing 1) in closed form over all labelled rows:
-- log_prior = ln((n_c + 1) / (n + K)), log_weight = ln((S_cj + 1) / (S_c + 10)).
WITH p AS (
  SELECT Survived, CASE WHEN Age IS NULL OR isnan(Age) THEN 0 ELSE CAST(trunc(greatest(least(Age, 2147483647), -2147483648)) AS INTEGER) END AS Age2, CASE WHEN Fare IS NULL OR isnan(Fare) THEN 0 ELSE CAST(trunc(greatest(least(Fare, 2147483647), -2147483648)) AS INTEGER) END AS Fare2, Pclass, Sex, SibSp, Parch, Embarked
  FROM passengers_train
), x AS (
  SELECT Survived,
         CAST(coalesce(CAST(Pclass AS VARCHAR) = '1', false) AS DOUBLE) AS x1,
         CAST(coalesce(CAST(Pclass AS VARCHAR) = '2', false) AS DOUBLE) AS x2,
         CAST(Age2 < 16 AS DOUBLE) AS x3,
         CAST(Age2 >= 16 AND coalesce(Sex = 'male', false) AS DOUBLE) AS x4,
         CAST(Age2 >= 16 AND coalesce(Sex = 'female', false) AS DOUBLE) AS x5,
         CAST(Age2 AS DOUBLE) AS x6,
         CAST(SibSp + Parch > 0 AS DOUBLE) AS x7,
         CAST(Fare2 AS DOUBLE) AS x8,
         CAST(coalesce(Embarked = 'Q', false) AS DOUBLE) AS x9,
         CAST(coalesce(Embarked = 'C', false) AS DOUBLE) AS x10
  FROM p
), c AS (
  SELECT Survived, count(*) AS n_c,
         sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(x4) AS s4, sum(x5) AS s5,
         sum(x6) AS s6, sum(x7) AS s7, sum(x8) AS s8, sum(x9) AS s9, sum(x10) AS s10
  FROM x GROUP BY Survived
), tot AS (
  SELECT sum(n_c) AS n, count(*) AS k FROM c
), cells AS (
  SELECT Survived, n_c, 1 AS slot, 'pClass1' AS feature, s1 AS s FROM c
  UNION ALL
  SELECT Survived, n_c, 2 AS slot, 'pClass2' AS feature, s2 AS s FROM c
  UNION ALL
  SELECT Survived, n_c, 3 AS slot, 'child' AS feature, s3 AS s FROM c
  UNION ALL
  SELECT Survived, n_c, 4 AS slot, 'male' AS feature, s4 AS s FROM c
  UNION ALL
  SELECT Survived, n_c, 5 AS slot, 'female' AS feature, s5 AS s FROM c
  UNION ALL
  SELECT Survived, n_c, 6 AS slot, 'Age2' AS feature, s6 AS s FROM c
  UNION ALL
  SELECT Survived, n_c, 7 AS slot, 'hasFamily' AS feature, s7 AS s FROM c
  UNION ALL
  SELECT Survived, n_c, 8 AS slot, 'Fare2' AS feature, s8 AS s FROM c
  UNION ALL
  SELECT Survived, n_c, 9 AS slot, 'embarkedQ' AS feature, s9 AS s FROM c
  UNION ALL
  SELECT Survived, n_c, 10 AS slot, 'embarkedC' AS feature, s10 AS s FROM c
)
SELECT Survived, CAST(slot AS INTEGER) AS slot, feature,
       ln((n_c + 1.0) / (tot.n + tot.k)) AS log_prior,
       ln((s + 1.0) / (sum(s) OVER (PARTITION BY Survived) + 10)) AS log_weight
FROM cells, tot
