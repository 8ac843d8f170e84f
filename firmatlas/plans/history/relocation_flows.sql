WITH steps AS (
    SELECT period, lag(period) OVER (ORDER BY period) AS previous FROM (SELECT DISTINCT period FROM establishments)
),
places AS (SELECT cnpj, period, max(municipio) AS place FROM establishments WHERE cnpj_basico IS NOT NULL GROUP BY ALL),
flows AS (
    SELECT steps.period, earlier.place AS origin, later.place AS target, count(*) AS moves
    FROM places later
    JOIN steps USING (period)
    JOIN places earlier ON (earlier.cnpj = later.cnpj AND earlier.period = previous)
    WHERE earlier.place <> later.place
    GROUP BY ALL
)
SELECT f.period // 100 AS year, f.period % 100 AS month, f.origin AS from_municipio, f.target AS to_municipio,
    f.moves AS establishments, f.moves - coalesce(back.moves, 0) AS net_flow
FROM flows f LEFT JOIN flows back ON (back.period = f.period AND back.origin = f.target AND back.target = f.origin)
