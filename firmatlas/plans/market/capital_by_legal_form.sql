WITH chosen AS (
    SELECT natureza_juridica, porte, capital_social_da_empresa AS capital FROM month_companies
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico ORDER BY capital DESC, natureza_juridica DESC, porte_da_empresa DESC
    ) = 1
)
SELECT natureza_juridica, porte, descricao AS legal_form, count(*) AS companies, count(capital) AS with_capital,
    sum(capital) AS total_capital, median(capital) AS median_capital, max(capital) AS max_capital
FROM chosen LEFT JOIN code_names ON (dataset = 'naturezas_juridicas' AND period = 202401 AND codigo = natureza_juridica)
GROUP BY ALL
