-- Title between the first ', ' and the next '. ' of each name.
SELECT PassengerId, CASE WHEN instr(Name, ', ') > 0 AND instr(substr(Name, instr(Name, ', ') + 2), '. ') > 1 THEN substr(substr(Name, instr(Name, ', ') + 2), 1, instr(substr(Name, instr(Name, ', ') + 2), '. ') - 1) END AS title
FROM passengers_train
