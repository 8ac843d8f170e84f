-- The folded legal names that have a trigram, and how many companies bear each.
SELECT folded AS name, count(DISTINCT cnpj_basico) AS companies
FROM month_companies JOIN folded ON text = razao_social
WHERE length(folded) >= 3
GROUP BY folded
