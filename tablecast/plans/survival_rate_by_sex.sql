-- Mean survival per recorded sex value, exact text.
SELECT Sex, avg(Survived) AS SurvivedRate
FROM passengers_train
GROUP BY Sex
