SELECT year, month, cnpj_basico, razao_social, opcao_pelo_simples, opcao_pelo_mei
FROM typed_companies LEFT JOIN typed_tax_regimes USING (year, month, cnpj_basico)
