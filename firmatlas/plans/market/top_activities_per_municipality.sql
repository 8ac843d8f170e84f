WITH counts AS (
    SELECT municipio, cnae_fiscal_principal AS cnae, count(DISTINCT cnpj) AS establishments
    FROM month_active WHERE municipio IS NOT NULL AND cnae_fiscal_principal IS NOT NULL GROUP BY ALL
)
SELECT municipio, (row_number() OVER (PARTITION BY municipio ORDER BY establishments DESC, cnae))::INT AS rank,
    m.descricao AS municipio_name, cnae, a.descricao AS cnae_name, establishments,
    establishments / sum(establishments) OVER (PARTITION BY municipio) AS share
FROM counts
LEFT JOIN code_names m ON (m.dataset = 'municipios' AND m.period = 202401 AND m.codigo = municipio)
LEFT JOIN code_names a ON (a.dataset = 'cnaes' AND a.period = 202401 AND a.codigo = cnae)
QUALIFY rank <= 5
