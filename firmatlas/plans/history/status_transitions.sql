WITH steps AS (
    SELECT period, lag(period) OVER (ORDER BY period) AS previous FROM (SELECT DISTINCT period FROM establishments)
),
states AS (
    SELECT cnpj, period, coalesce(first(situacao ORDER BY situacao_cadastral DESC), 'unknown') AS status
    FROM establishments WHERE cnpj_basico IS NOT NULL GROUP BY ALL
),
later AS (SELECT cnpj, period, status FROM states JOIN steps USING (period) WHERE previous IS NOT NULL),
earlier AS (SELECT cnpj, steps.period, status FROM states JOIN steps ON (previous = states.period)),
moves AS (
    SELECT period // 100 AS year, period % 100 AS month, coalesce(earlier.status, 'absent') AS from_status,
        coalesce(later.status, 'absent') AS to_status, count(*) AS establishments
    FROM later FULL JOIN earlier USING (cnpj, period)
    GROUP BY ALL
)
SELECT *, establishments / sum(establishments) OVER (PARTITION BY year, month, from_status) AS share FROM moves
