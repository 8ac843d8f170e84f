-- Counts the rows that the joins really give.
WITH all_months AS (
    SELECT cnpj_basico, count(*) AS rows_all_months
    FROM month_establishments e
    LEFT JOIN any_month_profiles ON (base_cnpj = cnpj_basico)
    LEFT JOIN codes m ON (m.dataset = 'municipios' AND m.codigo = e.municipio)
    LEFT JOIN codes a ON (a.dataset = 'cnaes' AND a.codigo = cnae_fiscal_principal)
    GROUP BY ALL
)
SELECT *
FROM (SELECT cnpj_basico, count(*) AS establishment_rows FROM month_establishments GROUP BY ALL)
JOIN (SELECT cnpj_basico, count(*) AS rows_same_month FROM enriched WHERE year = 2024 AND month = 1 GROUP BY ALL)
    USING (cnpj_basico)
JOIN all_months USING (cnpj_basico)
