WITH ordinary AS (SELECT * FROM month_persons QUALIFY count(*) OVER (PARTITION BY partner_name, partner_number) <= 50),
counted AS (SELECT *, count(*) OVER (PARTITION BY cnpj_basico) AS persons FROM ordinary)
SELECT a.cnpj_basico AS company_a, b.cnpj_basico AS company_b, count(*) AS shared_partners,
    count(*) / (a.persons + b.persons - count(*)) AS overlap
FROM counted a JOIN counted b USING (partner_name, partner_number)
WHERE a.cnpj_basico < b.cnpj_basico
GROUP BY a.cnpj_basico, b.cnpj_basico, a.persons, b.persons
