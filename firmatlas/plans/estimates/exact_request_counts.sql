-- Distinct requests per company key.
SELECT cnpj_basico, count(*) AS requests FROM requests WHERE cnpj_basico IS NOT NULL GROUP BY cnpj_basico
