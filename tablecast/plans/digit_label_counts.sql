-- Labelled images per digit.
SELECT label, count(*) AS cnt
FROM digits_train
GROUP BY label
