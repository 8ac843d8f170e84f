SELECT run_no, municipio, descricao AS municipio_name, count(DISTINCT cnpj) AS establishments,
    count(DISTINCT cnpj) FILTER (situacao_cadastral = '02') AS active
FROM (VALUES (1, 202401, 'SP'), (2, 202312, 'MG'), (3, 202401, 'SP'' OR ''1''=''1')) AS runs (run_no, period, uf)
JOIN establishments USING (period, uf)
LEFT JOIN code_names n ON (dataset = 'municipios' AND codigo = municipio AND n.period = runs.period)
GROUP BY ALL
