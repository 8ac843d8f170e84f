-- Each establishment active in the default month, and whether it has rows but is not active a month later.
SELECT cnpj, NOT active AS lapsed
FROM (SELECT DISTINCT cnpj FROM month_active)
LEFT JOIN (
    SELECT cnpj, count(*) FILTER (situacao_cadastral = '02') > 0 AS active
    FROM establishments
    WHERE period = 202402 AND cnpj_basico IS NOT NULL
    GROUP BY cnpj
) USING (cnpj)
