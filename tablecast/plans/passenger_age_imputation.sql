-- Ages of all passengers; a missing one is the median training age of the title, or of everybody.
WITH people AS (
    SELECT 'passengers_train' AS "table", PassengerId, Name, CASE WHEN NOT isnan(Age) THEN Age END AS Age FROM passengers_train
    UNION ALL
    SELECT 'passengers_score', PassengerId, Name, CASE WHEN NOT isnan(Age) THEN Age END FROM passengers_score
),
titled AS (
    SELECT *, nullif(regexp_extract(Name, '(?s)^.*?, (.*?)\. ', 1), '') AS title FROM people
),
medians AS (
    SELECT title, median(Age) AS Age FROM titled WHERE "table" = 'passengers_train' AND title IS NOT NULL GROUP BY title
)
SELECT t."table", t.PassengerId,
       coalesce(t.Age, m.Age, (SELECT median(Age) FROM titled WHERE "table" = 'passengers_train')) AS Age,
       t.Age IS NULL AS imputed
FROM titled t LEFT JOIN medians m ON t.title = m.title
