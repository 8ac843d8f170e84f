SELECT situacao_cadastral, situacao, count(*) AS row_count FROM establishments GROUP BY ALL
