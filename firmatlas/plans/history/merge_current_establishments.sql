SELECT cnpj, situacao_cadastral, data_situacao_cadastral, nome_fantasia, cnae_fiscal_principal, uf, municipio,
    min(period) OVER (PARTITION BY cnpj) AS first_period, period AS last_period,
    period = (SELECT max(period) FROM establishments WHERE cnpj_basico IS NOT NULL) AS in_latest
FROM establishments
WHERE cnpj_basico IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnpj
    ORDER BY period DESC, situacao_cadastral DESC, data_situacao_cadastral DESC, nome_fantasia DESC,
        cnae_fiscal_principal DESC, uf DESC, municipio DESC
) = 1
