SELECT * EXCLUDE (year, month, cnpj_basico) FROM enriched WHERE year = 2024 AND month = 1
