SELECT year, month, archive_name, printf('%d-%02d/%s.zip', year, month, archive_name) AS path,
    CASE WHEN http_status = 200 AND content IS NOT NULL THEN 'fetched' ELSE 'failed' END AS status,
    CASE WHEN http_status = 200 THEN octet_length(content) END AS size_bytes,
    CASE WHEN http_status = 200 THEN sha256(content) END AS sha256
FROM source_archives
