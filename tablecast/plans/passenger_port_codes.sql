-- Port of embarkation as an integer code: S 1, C 2, Q 3, anything else 1.
SELECT PassengerId,
       CASE WHEN Embarked = 'S' THEN 1 WHEN Embarked = 'C' THEN 2 WHEN Embarked = 'Q' THEN 3 ELSE 1 END AS port_code
FROM passengers_train
