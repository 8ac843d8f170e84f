SELECT year, month, uf, division, count(DISTINCT cnpj_basico) AS companies,
    count(DISTINCT cnpj_basico) FILTER (opcao_pelo_simples = 'S') AS simples_companies,
    count(DISTINCT cnpj_basico) FILTER (opcao_pelo_mei = 'S') AS mei_companies,
    simples_companies / count(DISTINCT cnpj_basico) AS simples_share,
    mei_companies / count(DISTINCT cnpj_basico) AS mei_share
FROM establishments LEFT JOIN tax_regimes USING (year, month, cnpj_basico)
WHERE identificador_matriz_filial = '1' AND situacao_cadastral = '02' AND cnpj_basico IS NOT NULL
GROUP BY year, month, uf, division
