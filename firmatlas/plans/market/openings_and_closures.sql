WITH months AS (
    SELECT uf, date_trunc('month', day)::DATE AS month_start, count(DISTINCT cnpj) FILTER (opens) AS opened,
        count(DISTINCT cnpj) FILTER (NOT opens) AS closed
    FROM (
        SELECT uf, cnpj, true AS opens, data_inicio_atividade AS day FROM month_establishments
        UNION ALL SELECT uf, cnpj, false, data_situacao_cadastral
        FROM month_establishments WHERE situacao_cadastral = '08'
    )
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *, opened - closed AS net,
    (sum(opened - closed) OVER (PARTITION BY uf ORDER BY month_start))::BIGINT AS running_net,
    (sum(opened) OVER (PARTITION BY uf ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING))::BIGINT AS opened_12m
FROM months
