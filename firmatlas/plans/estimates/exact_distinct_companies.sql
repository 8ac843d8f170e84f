-- Active companies per state and period, and over all periods as period 0.
SELECT uf, coalesce(period, 0) AS span, count(DISTINCT cnpj_basico) AS companies
FROM establishments
WHERE situacao_cadastral = '02' AND cnpj_basico IS NOT NULL AND uf IS NOT NULL
GROUP BY uf, ROLLUP (period)
