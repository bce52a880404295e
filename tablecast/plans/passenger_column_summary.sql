-- Typed summary of every passenger column: count, mean, sample deviation, extremes.
WITH meta("column", position, data_type) AS (
  VALUES
    ('PassengerId', 1, 'bigint'),
    ('Survived', 2, 'int'),
    ('Pclass', 3, 'int'),
    ('Name', 4, 'string'),
    ('Sex', 5, 'string'),
    ('Age', 6, 'double'),
    ('SibSp', 7, 'int'),
    ('Parch', 8, 'int'),
    ('Ticket', 9, 'string'),
    ('Fare', 10, 'double'),
    ('Cabin', 11, 'string'),
    ('Embarked', 12, 'string')
)
, num AS (
  SELECT "column", count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS stddev,
         min(v) AS min_value, max(v) AS max_value
  FROM (SELECT CAST("PassengerId" AS DOUBLE) AS "PassengerId", CAST("Survived" AS DOUBLE) AS "Survived", CAST("Pclass" AS DOUBLE) AS "Pclass", CAST("Age" AS DOUBLE) AS "Age", CAST("SibSp" AS DOUBLE) AS "SibSp", CAST("Parch" AS DOUBLE) AS "Parch", CAST("Fare" AS DOUBLE) AS "Fare" FROM passengers_train)
  UNPIVOT INCLUDE NULLS (v FOR "column" IN ("PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"))
  GROUP BY "column"
)
, txt AS (
  SELECT "column", count(v) AS non_null, min(v) AS min_text, max(v) AS max_text
  FROM (SELECT "Name", "Sex", "Ticket", "Cabin", "Embarked" FROM passengers_train)
  UNPIVOT INCLUDE NULLS (v FOR "column" IN ("Name", "Sex", "Ticket", "Cabin", "Embarked"))
  GROUP BY "column"
)
SELECT m."column", m.position, m.data_type,
       CAST(coalesce(n.non_null, t.non_null, 0) AS BIGINT) AS non_null,
       n.mean, n.stddev, n.min_value, n.max_value, t.min_text, t.max_text
FROM meta m
LEFT JOIN num n ON n."column" = m."column"
LEFT JOIN txt t ON t."column" = m."column"
