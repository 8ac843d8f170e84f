WITH steps AS (
    SELECT dataset, period, lag(period) OVER (PARTITION BY dataset ORDER BY period) AS previous
    FROM (SELECT DISTINCT dataset, period FROM codes)
),
later AS (SELECT n.*, true AS present FROM code_names n JOIN steps USING (dataset, period) WHERE previous IS NOT NULL),
earlier AS (
    SELECT n.* REPLACE (s.period AS period), true AS present
    FROM code_names n JOIN steps s ON (s.dataset = n.dataset AND previous = n.period)
)
SELECT dataset, period // 100 AS year, period % 100 AS month, codigo,
    CASE WHEN earlier.present IS NULL THEN 'added' WHEN later.present IS NULL THEN 'retired'
         WHEN earlier.descricao IS DISTINCT FROM later.descricao THEN 'renamed' END AS change,
    earlier.descricao AS old_description, later.descricao AS new_description
FROM later FULL JOIN earlier USING (dataset, period, codigo)
WHERE change IS NOT NULL
