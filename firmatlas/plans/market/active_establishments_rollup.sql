SELECT 'division' AS level, uf, municipio, division, count(DISTINCT cnpj) AS establishments,
    count(DISTINCT cnpj_basico) AS companies
FROM month_active GROUP BY uf, municipio, division
UNION ALL
SELECT 'municipality', uf, municipio, NULL, count(DISTINCT cnpj), count(DISTINCT cnpj_basico)
FROM month_active GROUP BY uf, municipio
UNION ALL
SELECT 'state', uf, NULL, NULL, count(DISTINCT cnpj), count(DISTINCT cnpj_basico) FROM month_active GROUP BY uf
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(DISTINCT cnpj), count(DISTINCT cnpj_basico) FROM month_active
