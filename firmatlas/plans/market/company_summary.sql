WITH units AS (
    SELECT cnpj_basico, count(DISTINCT cnpj) AS units,
        count(DISTINCT cnpj) FILTER (situacao_cadastral = '02') AS active,
        min(data_inicio_atividade) AS first_start, min(uf) FILTER (identificador_matriz_filial = '1') AS headquarters_uf
    FROM month_establishments GROUP BY ALL
),
people AS (
    SELECT cnpj_basico, count(*) AS people
    FROM (SELECT DISTINCT cnpj_basico, partner_name, cpf_cnpj_do_socio FROM month_partners)
    WHERE partner_name IS NOT NULL
    GROUP BY ALL
)
SELECT cnpj_basico, razao_social, capital, coalesce(units, 0) AS establishments,
    coalesce(active, 0) AS active_establishments,
    first_start, headquarters_uf, coalesce(people, 0) AS partners,
    EXISTS (FROM tax_regimes t
        WHERE t.cnpj_basico = c.cnpj_basico AND period = 202401 AND opcao_pelo_simples = 'S') AS in_simples
FROM (
    SELECT cnpj_basico, max(razao_social) AS razao_social, max(capital_social_da_empresa) AS capital
    FROM month_companies GROUP BY ALL
) c
LEFT JOIN units USING (cnpj_basico)
LEFT JOIN people USING (cnpj_basico)
