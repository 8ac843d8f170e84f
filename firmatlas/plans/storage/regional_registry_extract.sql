WITH RECURSIVE chosen AS (
    SELECT cnpj_basico FROM month_establishments WHERE uf = 'MG'
    UNION
    SELECT owner FROM chosen JOIN month_links ON owned = cnpj_basico
), e AS (
    SELECT * FROM month_establishments SEMI JOIN chosen USING (cnpj_basico)
    WHERE uf = 'MG' OR identificador_matriz_filial = '1'
), c AS (
    SELECT * FROM month_companies SEMI JOIN chosen USING (cnpj_basico)
), p AS (
    SELECT * FROM month_partners SEMI JOIN chosen USING (cnpj_basico)
), named (dataset, codigo) AS (
    SELECT 'municipios', municipio FROM e
    UNION SELECT 'cnaes', cnae_fiscal_principal FROM e
    UNION SELECT 'cnaes', trim(unnest(string_split(cnae_fiscal_secundario, ',')), ' ') FROM e
    UNION SELECT 'paises', pais FROM e
    UNION SELECT 'paises', pais FROM p
    UNION SELECT 'naturezas_juridicas', natureza_juridica FROM c
    UNION SELECT 'qualificacoes_de_socios', qualificacao_do_responsavel FROM c
    UNION SELECT 'qualificacoes_de_socios', unnest([qualificacao_do_socio, qualificacao_do_representante_legal]) FROM p
), kept (dataset, key_value) AS (
    SELECT 'estabelecimentos', cnpj_basico FROM e
    UNION ALL SELECT 'empresas', cnpj_basico FROM c
    UNION ALL SELECT 'socios', cnpj_basico FROM p
    UNION ALL SELECT 'dados_do_simples', cnpj_basico FROM tax_regimes SEMI JOIN chosen USING (cnpj_basico) WHERE period = 202401
    UNION ALL SELECT dataset, codigo FROM codes SEMI JOIN named USING (dataset, codigo) WHERE year = 2024 AND month = 1
)
SELECT dataset, key_value, count(*) AS row_count FROM kept GROUP BY ALL
