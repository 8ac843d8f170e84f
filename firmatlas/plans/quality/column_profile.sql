SELECT dataset, year, month, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
    count(DISTINCT value) AS distinct_count, min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length
FROM (SELECT *, CASE WHEN NOT list_contains(words, raw_value) THEN raw_value END AS value FROM cells, missing)
GROUP BY ALL
