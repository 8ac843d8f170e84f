WITH months AS (
    SELECT cnpj, period, max(situacao_cadastral) AS status,
        lag(max(situacao_cadastral)) OVER (PARTITION BY cnpj ORDER BY period) AS before
    FROM establishments WHERE cnpj_basico IS NOT NULL AND situacao_cadastral IS NOT NULL
    GROUP BY cnpj, period
)
SELECT cnpj, arg_max(status, period) AS situacao_cadastral, max(period) AS last_period, count(*)::INT AS months_seen,
    (count(*) FILTER (status <> before))::INT AS changes, max(period) FILTER (status <> before) AS last_change_period,
    arg_max(before, period) FILTER (status <> before) AS previous_status
FROM months
GROUP BY cnpj
