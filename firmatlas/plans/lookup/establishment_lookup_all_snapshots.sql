SELECT cnpj, nome_fantasia, situacao, data_situacao_cadastral, endereco, cep, uf, telefone,
    m.descricao AS municipio, a.descricao AS cnae, p.*
FROM (SELECT * FROM month_establishments WHERE cnpj_basico = '00000001') e
LEFT JOIN any_month_profiles p ON (base_cnpj = cnpj_basico)
LEFT JOIN codes m ON (m.dataset = 'municipios' AND m.codigo = e.municipio)
LEFT JOIN codes a ON (a.dataset = 'cnaes' AND a.codigo = cnae_fiscal_principal)
