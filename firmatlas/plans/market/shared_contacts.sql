SELECT kind, contact, count(DISTINCT cnpj_basico) AS companies, count(DISTINCT cnpj) AS establishments,
    count(DISTINCT cnpj) FILTER (situacao_cadastral = '02') AS active_establishments
FROM (
    SELECT *, 'email' AS kind,
        translate(trim(correio_eletronico, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM month_establishments WHERE contains(correio_eletronico, '@')
    UNION ALL SELECT *, 'phone', ddd_1 || ' ' || telefone_1 FROM month_establishments
    UNION ALL SELECT *, 'phone', ddd_2 || ' ' || telefone_2 FROM month_establishments
    UNION ALL SELECT *, 'address', address FROM month_establishments
)
WHERE contact IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT cnpj_basico) >= 3
