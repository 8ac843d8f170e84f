WITH held AS (
    SELECT dataset, year, month, count(*) AS row_count, count(DISTINCT key) AS distinct_keys
    FROM (
        SELECT dataset, year, month, codigo AS key FROM codes
        UNION ALL SELECT 'estabelecimentos', year, month, cnpj_basico FROM text_establishments
        UNION ALL SELECT 'empresas', year, month, cnpj_basico FROM text_companies
        UNION ALL SELECT 'dados_do_simples', year, month, cnpj_basico FROM text_tax_regimes
        UNION ALL SELECT 'socios', year, month, cnpj_basico FROM text_partners
    )
    GROUP BY ALL
),
grid AS (
    SELECT dataset, year, month, coalesce(row_count, 0) AS row_count, coalesce(distinct_keys, 0) AS distinct_keys
    FROM (SELECT DISTINCT stems.dataset, year, month FROM stems, held) LEFT JOIN held USING (dataset, year, month)
)
SELECT *, row_count - lag(row_count) OVER (PARTITION BY dataset ORDER BY year, month) AS row_change,
    min(row_count) OVER (PARTITION BY year, month) > 0 AS month_complete
FROM grid
