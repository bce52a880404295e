-- Count, mean, sample deviation and extremes of each labelled-image column.
SELECT "column",
       CASE "column" WHEN 'label' THEN 1 ELSE CAST(substr("column", 6) AS INTEGER) + 2 END AS position,
       'int' AS data_type,
       count(v) AS non_null,
       avg(v) AS mean,
       stddev_samp(v) AS stddev,
       CAST(min(v) AS DOUBLE) AS min_value,
       CAST(max(v) AS DOUBLE) AS max_value
FROM (UNPIVOT digits_train ON COLUMNS(*) INTO NAME "column" VALUE v)
GROUP BY "column"
