WITH RECURSIVE everyone AS (
    SELECT cnpj_basico FROM month_companies
    UNION SELECT cnpj_basico FROM month_partners
    UNION SELECT owner FROM month_links
),
-- A group's smallest key has no smaller neighbour, so only such keys need to spread.
spread (cnpj_basico, label) AS (
    SELECT cnpj_basico, cnpj_basico
    FROM everyone WHERE cnpj_basico NOT IN (SELECT company FROM month_ties WHERE neighbour < company)
    UNION
    SELECT neighbour, label FROM spread JOIN month_ties ON (company = cnpj_basico) WHERE label < neighbour
)
SELECT cnpj_basico, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM spread GROUP BY cnpj_basico
