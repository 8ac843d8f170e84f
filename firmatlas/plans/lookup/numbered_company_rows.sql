SELECT year, month, cnpj_basico, razao_social, natureza_juridica, porte_da_empresa,
    row_number() OVER (PARTITION BY period, cnpj_basico ORDER BY razao_social, natureza_juridica, porte_da_empresa) AS num
FROM companies
