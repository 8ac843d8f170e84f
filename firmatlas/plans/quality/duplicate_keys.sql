SELECT dataset, year, month, key_value, count(*) AS row_count, count(DISTINCT content) AS versions
FROM (
    SELECT 'estabelecimentos' AS dataset, year, month, concat(cnpj_basico, cnpj_ordem, cnpj_dv) AS key_value,
        to_json(t) AS content
    FROM typed_establishments t WHERE cnpj_basico IS NOT NULL
    UNION ALL SELECT 'empresas', year, month, cnpj_basico, to_json(t) FROM typed_companies t
    UNION ALL SELECT 'dados_do_simples', year, month, cnpj_basico, to_json(t) FROM typed_tax_regimes t
    UNION ALL SELECT dataset, year, month, codigo, to_json(t) FROM codes t
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
