SELECT partner_name, partner_number, count(*) AS companies,
    count(*) FILTER (cnpj_basico IN (SELECT cnpj_basico FROM month_active)) AS active_companies,
    sum(capital) AS total_capital, min(entry) AS first_entry
FROM month_persons
LEFT JOIN (SELECT cnpj_basico, max(capital_social_da_empresa) AS capital FROM month_companies GROUP BY ALL)
    USING (cnpj_basico)
GROUP BY partner_name, partner_number
