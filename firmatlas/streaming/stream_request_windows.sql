WITH hourly AS (SELECT *, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS window_start FROM requests),
leaders AS (
    SELECT window_start, cnpj_basico AS top_company, count(*) AS top_requests
    FROM hourly WHERE cnpj_basico IS NOT NULL GROUP BY window_start, cnpj_basico
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, cnpj_basico) = 1
)
SELECT window_start, count(*) AS requests,
    count(*) FILTER (cnpj_basico IS NULL OR year IS NULL OR month IS NULL) AS bad_requests,
    count(DISTINCT cnpj_basico) AS companies, top_company, coalesce(top_requests, 0) AS top_requests
FROM hourly LEFT JOIN leaders USING (window_start)
GROUP BY ALL
