WITH steps AS (
    SELECT period, lag(period) OVER (ORDER BY period) AS previous FROM (SELECT DISTINCT period FROM partners)
),
members AS (
    SELECT period, cnpj_basico, partner_name, coalesce(cpf_cnpj_do_socio, '') AS partner_number
    FROM partners WHERE cnpj_basico IS NOT NULL AND partner_name IS NOT NULL
),
later AS (SELECT members.* FROM members JOIN steps USING (period) WHERE previous IS NOT NULL),
earlier AS (SELECT steps.period, members.* EXCLUDE (period) FROM members JOIN steps ON (previous = members.period))
SELECT period // 100 AS year, period % 100 AS month, * EXCLUDE (period)
FROM (
    SELECT *, 'joined' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'left' FROM (FROM earlier EXCEPT FROM later)
)
