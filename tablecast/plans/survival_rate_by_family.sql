-- Mean survival with and without relatives aboard.
SELECT (SibSp + Parch > 0) AS hasFamily, avg(Survived) AS SurvivedRate
FROM passengers_train
GROUP BY 1
