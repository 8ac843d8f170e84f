SELECT e.year, e.month, cnpj, p.* EXCLUDE (year, month)
FROM establishments e LEFT JOIN profiles p ON (base_cnpj = cnpj_basico AND p.year = e.year AND p.month = e.month)
