SELECT * EXCLUDE (cnpj_basico) FROM enriched SEMI JOIN requests USING (year, month, cnpj_basico)
