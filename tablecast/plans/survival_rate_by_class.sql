-- Mean survival per ticket class.
SELECT Pclass, avg(Survived) AS SurvivedRate
FROM passengers_train
GROUP BY Pclass
