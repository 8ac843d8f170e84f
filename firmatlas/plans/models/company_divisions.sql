-- The division of each named company, from the smallest main activity of its headquarters.
SELECT cnpj_basico, left(min(cnae_fiscal_principal), 2) AS division
FROM month_establishments JOIN month_names USING (cnpj_basico)
WHERE identificador_matriz_filial = '1' AND cnae_fiscal_principal IS NOT NULL AND razao_social IS NOT NULL
GROUP BY cnpj_basico
