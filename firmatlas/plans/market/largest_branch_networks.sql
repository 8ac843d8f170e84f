WITH networks AS (
    SELECT cnpj_basico, count(DISTINCT cnpj) AS establishments, count(DISTINCT uf) AS states,
        count(DISTINCT municipio) AS municipalities
    FROM month_active GROUP BY ALL
),
main_states AS (
    SELECT cnpj_basico, uf AS main_uf FROM month_active WHERE uf IS NOT NULL GROUP BY cnpj_basico, uf
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY count(DISTINCT cnpj) DESC, uf) = 1
)
SELECT (row_number() OVER (ORDER BY establishments DESC, cnpj_basico))::INT AS rank, cnpj_basico, razao_social,
    establishments, states, municipalities, main_uf
FROM networks LEFT JOIN main_states USING (cnpj_basico) LEFT JOIN month_names USING (cnpj_basico)
QUALIFY rank <= 100
