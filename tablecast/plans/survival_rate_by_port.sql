-- Mean survival per port of embarkation, exact text, NULL as its own group.
SELECT Embarked, avg(Survived) AS SurvivedRate
FROM passengers_train
GROUP BY Embarked
