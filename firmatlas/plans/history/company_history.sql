WITH steps AS (
    SELECT period, row_number() OVER (ORDER BY period) AS position, lead(period) OVER (ORDER BY period) AS next_period
    FROM (SELECT DISTINCT period FROM companies)
),
states AS (
    SELECT cnpj_basico, period, razao_social, natureza_juridica, porte_da_empresa, capital_social_da_empresa
    FROM companies
    WHERE cnpj_basico IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico, period
        ORDER BY razao_social DESC, natureza_juridica DESC, porte_da_empresa DESC, capital_social_da_empresa DESC
    ) = 1
),
islands AS (
    SELECT *, position - row_number() OVER (
        PARTITION BY cnpj_basico, razao_social, natureza_juridica, porte_da_empresa, capital_social_da_empresa
        ORDER BY period
    ) AS island
    FROM states JOIN steps USING (period)
)
SELECT cnpj_basico, (row_number() OVER (PARTITION BY cnpj_basico ORDER BY min(period)))::INT AS version,
    min(period) AS valid_from, last(next_period ORDER BY period) AS valid_to,
    razao_social, natureza_juridica, porte_da_empresa, capital_social_da_empresa
FROM islands
GROUP BY cnpj_basico, razao_social, natureza_juridica, porte_da_empresa, capital_social_da_empresa, island
