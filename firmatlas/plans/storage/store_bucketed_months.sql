WITH key_sizes AS (
    SELECT 'estabelecimentos' AS dataset, year, month, cnpj_basico, count(*) AS size FROM establishments GROUP BY ALL
    UNION ALL SELECT 'empresas', year, month, cnpj_basico, count(*) FROM companies GROUP BY ALL
    UNION ALL SELECT 'dados_do_simples', year, month, cnpj_basico, count(*) FROM tax_regimes GROUP BY ALL
)
SELECT dataset, year, month, sum(size)::BIGINT AS row_count, sum(if(joined >= 100000, size, 0))::BIGINT AS crowded_rows
FROM (SELECT *, product(size) OVER (PARTITION BY year, month, cnpj_basico) AS joined FROM key_sizes)
GROUP BY ALL
