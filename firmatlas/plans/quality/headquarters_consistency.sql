WITH units AS (
    SELECT cnpj_basico, count(DISTINCT cnpj) AS units,
        count(DISTINCT cnpj) FILTER (identificador_matriz_filial = '1') AS heads
    FROM month_establishments
    GROUP BY ALL
)
SELECT cnpj_basico,
    CASE WHEN month_names.cnpj_basico IS NULL THEN 'no_company_row' WHEN units IS NULL THEN 'no_establishment'
         WHEN heads = 0 THEN 'no_headquarters' WHEN heads > 1 THEN 'several_headquarters' END AS problem,
    coalesce(units, 0) AS establishments, coalesce(heads, 0) AS headquarters
FROM units FULL JOIN month_names USING (cnpj_basico)
WHERE problem IS NOT NULL
