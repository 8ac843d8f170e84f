WITH phrases (phrase, wanted) AS (
    VALUES ('café', ['CAFE']), ('Panificação Ltda', ['PANIFICACAO', 'LTDA']),
           ('mercado vrandoxi', ['MERCADO', 'VRANDOXI']), ('S/A', ['S', 'A'])
),
names AS (
    SELECT cnpj_basico, razao_social AS text, NULL AS cnpj FROM month_companies
    UNION ALL SELECT cnpj_basico, nome_fantasia, cnpj FROM month_establishments
)
SELECT phrase, cnpj_basico, bool_or(cnpj IS NULL) AS in_legal_name, count(DISTINCT cnpj) AS matching_establishments
FROM names JOIN folded USING (text) JOIN phrases ON list_has_all(string_split(folded, ' '), wanted)
GROUP BY ALL
