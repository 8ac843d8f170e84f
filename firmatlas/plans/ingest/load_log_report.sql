SELECT dataset, year, month,
    count(DISTINCT archive_name) AS archives,
    count(DISTINCT archive_name) - count(DISTINCT archive_name) FILTER (event = 'loaded') AS unfinished_archives,
    count(*) FILTER (event = 'started') AS started,
    count(*) FILTER (event = 'loaded') AS loaded,
    count(*) FILTER (event = 'failed') AS failed,
    count(*) FILTER (event = 'skipped') AS skipped,
    sum(seconds) FILTER (event = 'loaded') AS total_seconds,
    max(seconds) FILTER (event = 'loaded') AS max_seconds,
    max(logged_at) AT TIME ZONE 'UTC' AS last_entry_at
FROM log_entries JOIN stems ON stem = rtrim(archive_name, '0123456789')
WHERE event <> 'probe'
GROUP BY dataset, year, month
