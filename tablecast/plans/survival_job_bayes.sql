-- Survival job with multinomial naive Bayes (smoothing 1) in closed form: priors and weights
-- from the 70% part of the seeded PassengerId split, then the class with the larger score.
WITH t AS (
  SELECT *, CASE WHEN Age IS NULL OR isnan(Age) THEN 0 ELSE CAST(trunc(greatest(least(Age, 2147483647), -2147483648)) AS INTEGER) END AS Age2, CASE WHEN Fare IS NULL OR isnan(Fare) THEN 0 ELSE CAST(trunc(greatest(least(Fare, 2147483647), -2147483648)) AS INTEGER) END AS Fare2,
         ((((PassengerId % 2147483647) + 2147483647) % 2147483647) * 48271 + 12345) % 2147483647 AS z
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
  FROM t
  WHERE ((z * z) % 2147483647) % 100 < 70
), c AS (
  SELECT Survived, count(*) AS n_c, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(x4) AS s4, sum(x5) AS s5, sum(x6) AS s6, sum(x7) AS s7, sum(x8) AS s8, sum(x9) AS s9, sum(x10) AS s10
  FROM x GROUP BY Survived
), tot AS (
  SELECT sum(n_c) AS n, count(*) AS k FROM c
), w AS (
  SELECT Survived, ln((n_c + 1.0) / (tot.n + tot.k)) AS lp,
         ln((s1 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + 10)) AS w1,
         ln((s2 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + 10)) AS w2,
         ln((s3 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + 10)) AS w3,
         ln((s4 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + 10)) AS w4,
         ln((s5 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + 10)) AS w5,
         ln((s6 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + 10)) AS w6,
         ln((s7 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + 10)) AS w7,
         ln((s8 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + 10)) AS w8,
         ln((s9 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + 10)) AS w9,
         ln((s10 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + 10)) AS w10
  FROM c, tot
), s AS (
  SELECT PassengerId,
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
  FROM (SELECT *, CASE WHEN Age IS NULL OR isnan(Age) THEN 0 ELSE CAST(trunc(greatest(least(Age, 2147483647), -2147483648)) AS INTEGER) END AS Age2, CASE WHEN Fare IS NULL OR isnan(Fare) THEN 0 ELSE CAST(trunc(greatest(least(Fare, 2147483647), -2147483648)) AS INTEGER) END AS Fare2 FROM passengers_score)
)
SELECT s.PassengerId,
       CASE WHEN w1.lp + s.x1 * w1.w1 + s.x2 * w1.w2 + s.x3 * w1.w3 + s.x4 * w1.w4 + s.x5 * w1.w5 + s.x6 * w1.w6 + s.x7 * w1.w7 + s.x8 * w1.w8 + s.x9 * w1.w9 + s.x10 * w1.w10 > w0.lp + s.x1 * w0.w1 + s.x2 * w0.w2 + s.x3 * w0.w3 + s.x4 * w0.w4 + s.x5 * w0.w5 + s.x6 * w0.w6 + s.x7 * w0.w7 + s.x8 * w0.w8 + s.x9 * w0.w9 + s.x10 * w0.w10 THEN 1 ELSE 0 END AS Survived
FROM s, (SELECT * FROM w WHERE Survived = 0) w0, (SELECT * FROM w WHERE Survived = 1) w1
