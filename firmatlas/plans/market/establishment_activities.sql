SELECT cnpj, cnae, bool_or(cnae IS NOT DISTINCT FROM cnae_fiscal_principal) AS is_main, codigo IS NOT NULL AS known,
    descricao
FROM (SELECT cnpj, cnae_fiscal_principal, unnest(activities) AS cnae FROM month_establishments)
LEFT JOIN code_names ON (dataset = 'cnaes' AND period = 202401 AND codigo = cnae)
GROUP BY ALL
