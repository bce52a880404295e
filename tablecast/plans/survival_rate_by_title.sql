-- Rows and mean survival per title taken from the name.
SELECT CASE WHEN instr(Name, ', ') > 0 AND instr(substr(Name, instr(Name, ', ') + 2), '. ') > 1 THEN substr(substr(Name, instr(Name, ', ') + 2), 1, instr(substr(Name, instr(Name, ', ') + 2), '. ') - 1) END AS title, count(*) AS "rows", avg(Survived) AS SurvivedRate
FROM passengers_train
GROUP BY 1
