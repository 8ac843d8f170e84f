SELECT 'estabelecimentos' AS dataset, * FROM typed_establishments
UNION ALL BY NAME SELECT 'empresas' AS dataset, * FROM typed_companies
UNION ALL BY NAME SELECT 'dados_do_simples' AS dataset, * FROM typed_tax_regimes
UNION ALL BY NAME SELECT 'socios' AS dataset, * FROM typed_partners
UNION ALL BY NAME SELECT dataset, codigo, descricao, year, month FROM codes
