SELECT c.year, c.month, cnpj_basico, natureza_juridica, descricao
FROM companies c LEFT JOIN codes f
    ON (dataset = 'naturezas_juridicas' AND codigo = natureza_juridica AND f.period = c.period)
