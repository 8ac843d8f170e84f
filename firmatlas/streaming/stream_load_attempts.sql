SELECT entry_id, year, month, archive_name, (count(*) FILTER (event = 'started') OVER archive)::INT AS attempt,
    logged_at AT TIME ZONE 'UTC' AS started_at,
    CASE lead(event) OVER archive WHEN 'loaded' THEN 'loaded' WHEN 'failed' THEN 'failed'
         WHEN 'started' THEN 'abandoned' ELSE 'open' END AS outcome,
    CASE WHEN outcome IN ('loaded', 'failed') THEN lead(logged_at) OVER archive AT TIME ZONE 'UTC' END AS ended_at
FROM log_entries
WHERE event IN ('started', 'loaded', 'failed') AND archive_name IS NOT NULL
WINDOW archive AS (PARTITION BY year, month, archive_name ORDER BY logged_at, entry_id)
QUALIFY event = 'started'
