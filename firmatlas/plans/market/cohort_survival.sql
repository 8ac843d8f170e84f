WITH lives AS (
    SELECT cnpj, min(data_inicio_atividade) AS started, count(*) FILTER (situacao_cadastral = '08') > 0 AS closed,
        min(data_situacao_cadastral) FILTER (situacao_cadastral = '08') AS ended
    FROM month_establishments
    GROUP BY ALL
)
SELECT year(started)::INT AS cohort_year, horizon_years, count(*) AS eligible,
    count(*) FILTER (NOT closed OR ended > started + 365 * horizon_years) AS survivors,
    survivors / eligible AS survival_rate
FROM lives, (VALUES (1), (2), (5), (10)) AS horizons (horizon_years)
WHERE started + 365 * horizon_years <= DATE '2024-01-01' AND (NOT closed OR ended >= started)
GROUP BY cohort_year, horizon_years
