SELECT run_day,
    year(run_day - INTERVAL 1 MONTH)::INT AS previous_year, month(run_day - INTERVAL 1 MONTH)::INT AS previous_month,
    year(run_day)::INT AS current_year, month(run_day)::INT AS current_month,
    last_day(run_day) + 1 AS next_run, count(*) AS entries
FROM (SELECT (logged_at AT TIME ZONE 'America/Sao_Paulo')::DATE AS run_day FROM log_entries)
GROUP BY run_day
