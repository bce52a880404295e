-- Mean survival per whole fare; a missing fare counts as 0.
SELECT CASE WHEN Fare IS NULL OR isnan(Fare) THEN 0 ELSE CAST(trunc(greatest(least(Fare, 2147483647), -2147483648)) AS INTEGER) END AS Fare_INT, avg(Survived) AS SurvivedRate
FROM passengers_train
GROUP BY 1
