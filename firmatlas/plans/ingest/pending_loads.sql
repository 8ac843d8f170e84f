SELECT year, month, archive_name, dataset,
    count(*) FILTER (event = 'started') AS attempts,
    first(event ORDER BY logged_at DESC, entry_id DESC) AS last_event,
    any_value(octet_length(content)) AS size_bytes
FROM (
    SELECT * FROM dataset_archives
    QUALIFY row_number() OVER (PARTITION BY year, month, archive_name ORDER BY published_at DESC, archive_id DESC) = 1
)
JOIN published USING (year, month)
LEFT JOIN log_entries USING (year, month, archive_name)
GROUP BY archive_id, year, month, archive_name, dataset
HAVING count(*) FILTER (event = 'loaded') = 0
