SELECT * EXCLUDE (cnpj_basico) FROM enriched
