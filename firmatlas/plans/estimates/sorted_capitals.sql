-- All amounts of share capital per month and size, in ascending order.
SELECT year, month, coalesce(porte, 'unknown') AS size, list_sort(list(capital_social_da_empresa)) AS amounts
FROM companies
WHERE capital_social_da_empresa IS NOT NULL
GROUP BY ALL
