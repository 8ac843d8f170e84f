SELECT e.year, e.month, cnpj, cnae_fiscal_principal, descricao AS cnae
FROM establishments e
LEFT JOIN codes a ON (dataset = 'cnaes' AND codigo = cnae_fiscal_principal AND a.period = e.period)
