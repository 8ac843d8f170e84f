SELECT dataset, column_name, raw_value,
    CASE WHEN list_contains(words, raw_value) THEN 'null_word'
         WHEN starts_with(column_name, 'data_') AND raw_value NOT IN (SELECT text FROM days) THEN 'bad_date'
         WHEN column_name = 'capital_social_da_empresa'
             AND raw_value NOT IN (SELECT text FROM amounts) THEN 'bad_amount'
    END AS reason,
    count(*) AS row_count, min(year * 100 + month) AS first_period, max(year * 100 + month) AS last_period
FROM cells, missing
WHERE raw_value <> '' AND reason IS NOT NULL
GROUP BY ALL
