SELECT 'estabelecimentos' AS dataset, * FROM text_establishments
UNION ALL BY NAME SELECT 'empresas' AS dataset, * FROM text_companies
UNION ALL BY NAME SELECT 'dados_do_simples' AS dataset, * FROM text_tax_regimes
UNION ALL BY NAME SELECT 'socios' AS dataset, * FROM text_partners
UNION ALL BY NAME SELECT dataset, codigo, descricao, year, month FROM codes
