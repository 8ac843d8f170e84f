WITH names AS (
    SELECT * FROM (
        SELECT 'empresas' AS dataset, period, cnpj_basico AS codigo, max(razao_social) AS descricao
        FROM companies GROUP BY ALL
        UNION ALL SELECT * FROM code_names
    )
    WHERE period <= 202402
    QUALIFY period = max(period) OVER (PARTITION BY dataset, codigo)
)
SELECT cnpj, c.descricao AS razao_social, c.period AS company_period, m.descricao AS municipio,
    m.period AS municipio_period, a.descricao AS cnae, a.period AS cnae_period
FROM establishments e
LEFT JOIN names c ON (c.dataset = 'empresas' AND c.codigo = cnpj_basico)
LEFT JOIN names m ON (m.dataset = 'municipios' AND m.codigo = e.municipio)
LEFT JOIN names a ON (a.dataset = 'cnaes' AND a.codigo = cnae_fiscal_principal)
WHERE e.period = 202402
