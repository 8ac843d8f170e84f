-- Active establishments by state and company size; which month? The last statement takes it.
CREATE OR REPLACE TEMPORARY VIEW active_establishments AS
SELECT year, month, cnpj_basico, concat_ws('', cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj, uf
FROM estabelecimentos
WHERE situacao_cadastral = '02' AND cnpj_basico IS NOT NULL;

/* Null-safe equality gives the sizes a shuffle of their own, so that a large chain can be split. */
CREATE OR REPLACE TEMPORARY VIEW segmented_establishments AS
SELECT a.*, concat(coalesce(a.uf, '?'), ';', coalesce(s.porte, '?')) AS segment
FROM active_establishments a
LEFT JOIN (
    SELECT year, month, cnpj_basico, max(porte_da_empresa) AS porte FROM empresas GROUP BY year, month, cnpj_basico
) s ON a.year = s.year AND a.month = s.month AND a.cnpj_basico <=> s.cnpj_basico;

SELECT segment, count(DISTINCT cnpj) AS establishments, count(DISTINCT cnpj_basico) AS companies
FROM segmented_establishments
WHERE year = ? AND month = ?
GROUP BY segment;
