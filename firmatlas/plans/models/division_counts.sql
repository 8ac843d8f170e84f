-- Active establishments per municipality and division.
SELECT municipio, division, count(DISTINCT cnpj) AS establishments
FROM month_active
WHERE municipio IS NOT NULL AND division IS NOT NULL
GROUP BY ALL
