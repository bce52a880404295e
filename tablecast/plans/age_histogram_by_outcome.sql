-- Rows per round age band (at most 50 bands, missing ages as 0) and outcome.
WITH a AS (
  SELECT CASE WHEN Age IS NULL OR isnan(Age) THEN 0 ELSE CAST(trunc(greatest(least(Age, 2147483647), -2147483648)) AS INTEGER) END AS v, Survived, count(*) AS n
  FROM passengers_train
  GROUP BY 1, 2
), span AS (
  SELECT max(v) - min(v) AS s FROM a
), steps AS (
  SELECT m.m * CAST(pow(10, e.range) AS BIGINT) AS step
  FROM (VALUES (1), (2), (5)) AS m(m), range(0, 15) AS e
), chosen AS (
  SELECT min(step) AS step FROM steps, span WHERE span.s <= 50 * step
), b AS (
  SELECT CAST(floor(v / chosen.step) * chosen.step AS INTEGER) AS bin_start, chosen.step, Survived, n
  FROM a, chosen
)
SELECT bin_start, CAST(bin_start + step AS INTEGER) AS bin_end, Survived, CAST(sum(n) AS BIGINT) AS cnt
FROM b
GROUP BY bin_start, step, Survived
