WITH checked (dataset, column_name, target) AS (
    VALUES ('estabelecimentos', 'cnpj_basico', 'empresas'), ('dados_do_simples', 'cnpj_basico', 'empresas'),
           ('socios', 'cnpj_basico', 'empresas'), ('estabelecimentos', 'municipio', 'municipios'),
           ('estabelecimentos', 'cnae_fiscal_principal', 'cnaes'), ('estabelecimentos', 'pais', 'paises'),
           ('socios', 'pais', 'paises'), ('empresas', 'natureza_juridica', 'naturezas_juridicas'),
           ('empresas', 'qualificacao_do_responsavel', 'qualificacoes_de_socios'),
           ('socios', 'qualificacao_do_socio', 'qualificacoes_de_socios')
),
known AS (
    SELECT dataset AS target, year, month, codigo AS raw_value FROM codes
    UNION ALL SELECT 'empresas', year, month, cnpj_basico FROM text_companies
)
SELECT dataset, column_name, year, month, raw_value AS orphan_value, count(*) AS row_count
FROM cells JOIN checked USING (dataset, column_name) ANTI JOIN known USING (target, year, month, raw_value), missing
WHERE NOT list_contains(words, raw_value)
GROUP BY ALL
