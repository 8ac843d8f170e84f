SELECT run_no, coalesce(uf, '?') || ';' || coalesce(size, '?') AS segment,
    count(DISTINCT cnpj) AS establishments, count(DISTINCT cnpj_basico) AS companies
FROM establishments
JOIN (VALUES (1, 202401), (2, 202312)) runs (run_no, period) USING (period)
LEFT JOIN (SELECT period, cnpj_basico, max(porte_da_empresa) AS size FROM companies GROUP BY ALL) USING (period, cnpj_basico)
WHERE situacao_cadastral = '02' AND cnpj_basico IS NOT NULL
GROUP BY ALL
