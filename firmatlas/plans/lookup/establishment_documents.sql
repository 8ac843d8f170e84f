WITH names AS (
    SELECT dataset, codigo, max(descricao) AS descricao FROM codes WHERE year = 2024 AND month = 1 GROUP BY ALL
), chosen AS (
    SELECT * FROM month_establishments
    QUALIFY row_number() OVER (
        PARTITION BY cnpj
        ORDER BY cnpj_basico DESC, situacao_cadastral DESC, nome_fantasia DESC, municipio DESC,
            cnae_fiscal_principal DESC, cnae_fiscal_secundario DESC
    ) = 1
), items AS (
    SELECT cnpj, cnae_fiscal_principal AS main, cnae_fiscal_principal AS codigo FROM chosen
    UNION
    SELECT cnpj, cnae_fiscal_principal, trim(unnest(string_split(cnae_fiscal_secundario, ',')), ' ') FROM chosen
), activity_lists AS (
    SELECT cnpj, list(
        {codigo: i.codigo, descricao: descricao, is_main: i.codigo IS NOT DISTINCT FROM main}
        ORDER BY i.codigo IS DISTINCT FROM main, i.codigo
    ) AS activities
    FROM items i LEFT JOIN names n ON dataset = 'cnaes' AND n.codigo = i.codigo
    WHERE i.codigo != ''
    GROUP BY cnpj
), partner_lists AS (
    SELECT cnpj_basico, list(
        {nome_do_socio: nome_do_socio, cpf_cnpj_do_socio: cpf_cnpj_do_socio, role: role, country: country}
        ORDER BY nome_do_socio NULLS FIRST, cpf_cnpj_do_socio NULLS FIRST, role NULLS FIRST, country NULLS FIRST
    ) AS partners
    FROM (
        SELECT DISTINCT cnpj_basico, nome_do_socio, cpf_cnpj_do_socio, r.descricao AS role, c.descricao AS country
        FROM month_partners
        LEFT JOIN names r ON r.dataset = 'qualificacoes_de_socios' AND r.codigo = qualificacao_do_socio
        LEFT JOIN names c ON c.dataset = 'paises' AND c.codigo = pais
    )
    GROUP BY cnpj_basico
), firms AS (
    SELECT cnpj_basico, max(razao_social) AS razao_social, max(natureza_juridica) AS form FROM month_companies GROUP BY ALL
), members AS (
    SELECT DISTINCT cnpj_basico, true AS in_simples FROM tax_regimes WHERE period = 202401 AND opcao_pelo_simples = 'S'
)
SELECT cnpj, nome_fantasia, situacao, m.descricao AS municipio, razao_social, f.descricao AS legal_form,
    coalesce(in_simples, false) AS in_simples, coalesce(a.activities, []) AS activities, coalesce(l.partners, []) AS partners
FROM chosen
LEFT JOIN activity_lists a USING (cnpj)
LEFT JOIN partner_lists l USING (cnpj_basico)
LEFT JOIN firms USING (cnpj_basico)
LEFT JOIN members USING (cnpj_basico)
LEFT JOIN names m ON m.dataset = 'municipios' AND m.codigo = chosen.municipio
LEFT JOIN names f ON f.dataset = 'naturezas_juridicas' AND f.codigo = form
