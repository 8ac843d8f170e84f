WITH numbers AS (
    SELECT cnpj, count(*) AS row_count, regexp_full_match(cnpj, '[0-9A-Z]{12}[0-9]{2}') AS well_formed,
        list_transform(range(1, 13), lambda i: unicode(cnpj[i]) - 48) AS worth
    FROM establishments
    GROUP BY cnpj
),
digits AS (
    SELECT *,
        list_dot_product(worth, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INT % 11 AS first_rest,
        CASE WHEN first_rest < 2 THEN 0 ELSE 11 - first_rest END AS first_digit,
        (list_dot_product(worth, [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3])::INT + 2 * first_digit) % 11 AS second_rest,
        CASE WHEN well_formed THEN concat(first_digit, CASE WHEN second_rest < 2 THEN 0 ELSE 11 - second_rest END) END
            AS expected_digits
    FROM numbers
)
SELECT cnpj,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN right(cnpj, 2) = expected_digits THEN 'valid'
         ELSE 'wrong_digits' END AS verdict,
    expected_digits, row_count
FROM digits
