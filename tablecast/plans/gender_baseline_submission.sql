-- Sex-only baseline: survives exactly when Sex is the text 'female'.
SELECT PassengerId, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS Survived
FROM passengers_score
