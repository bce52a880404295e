-- Per-fare survival rates grouped into round bands (step 1, 2 or 5 times a power of ten, at most 10 bands).
WITH f AS (
  SELECT CASE WHEN Fare IS NULL OR isnan(Fare) THEN 0 ELSE CAST(trunc(greatest(least(Fare, 2147483647), -2147483648)) AS INTEGER) END AS v, count(*) AS n, sum(Survived) AS hits
  FROM passengers_train
  GROUP BY 1
), span AS (
  SELECT max(v) - min(v) AS s FROM f
), steps AS (
  SELECT m.m * CAST(pow(10, e.range) AS BIGINT) AS step
  FROM (VALUES (1), (2), (5)) AS m(m), range(0, 15) AS e
), chosen AS (
  SELECT min(step) AS step FROM steps, span WHERE span.s <= 10 * step
), b AS (
  SELECT CAST(floor(v / chosen.step) * chosen.step AS INTEGER) AS bin_start, chosen.step, v, n, hits
  FROM f, chosen
)
SELECT bin_start, CAST(bin_start + step AS INTEGER) AS bin_end,
       count(*) AS fares, CAST(sum(n) AS BIGINT) AS "rows",
       avg(CAST(hits AS DOUBLE) / n) AS rate_unweighted,
       CAST(sum(hits) AS DOUBLE) / sum(n) AS rate_weighted
FROM b
GROUP BY bin_start, step
