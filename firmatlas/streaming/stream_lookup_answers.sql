WITH found AS (
    SELECT year, month, cnpj_basico, count(DISTINCT cnpj) AS units,
        count(DISTINCT cnpj) FILTER (situacao_cadastral = '02') AS active
    FROM establishments GROUP BY ALL
),
names AS (SELECT year, month, cnpj_basico, max(razao_social) AS name FROM companies GROUP BY ALL)
SELECT request_id, year, month, cnpj_basico,
    CASE WHEN year IS NULL OR month IS NULL OR cnpj_basico IS NULL THEN 'bad_parameter'
         WHEN stored IS NULL THEN 'no_snapshot' WHEN units IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
    coalesce(units, 0) AS establishments, coalesce(active, 0) AS active_establishments,
    CASE WHEN units IS NOT NULL THEN name END AS razao_social
FROM requests
LEFT JOIN (SELECT DISTINCT year, month, true AS stored FROM estabelecimentos) USING (year, month)
LEFT JOIN found USING (year, month, cnpj_basico)
LEFT JOIN names USING (year, month, cnpj_basico)
