-- Rows per port of embarkation, exact text, NULL included.
SELECT Embarked, count(*) AS CNT
FROM passengers_train
GROUP BY Embarked
