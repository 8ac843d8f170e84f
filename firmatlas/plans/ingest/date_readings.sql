SELECT raw_value, day, count(*) AS occurrences
FROM cells LEFT JOIN days ON text = raw_value
WHERE starts_with(column_name, 'data_')
GROUP BY ALL
