SELECT porte_da_empresa, porte, count(*) AS row_count FROM companies GROUP BY ALL
