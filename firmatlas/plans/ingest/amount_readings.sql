SELECT capital_social_da_empresa AS raw_value, amount, count(*) AS occurrences
FROM empresas LEFT JOIN amounts ON text = capital_social_da_empresa
GROUP BY ALL
