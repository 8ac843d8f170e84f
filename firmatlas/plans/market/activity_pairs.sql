WITH items AS (SELECT DISTINCT * FROM (SELECT cnpj, unnest(activities) AS code FROM month_active)),
counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS sets FROM items)
SELECT a.code AS cnae_a, b.code AS cnae_b, count(*) AS together, a.sets AS count_a, b.sets AS count_b,
    count(*) * (SELECT count(DISTINCT cnpj) FROM items) / (a.sets * b.sets) AS lift
FROM counted a JOIN counted b ON (a.cnpj = b.cnpj AND a.code < b.code)
GROUP BY a.code, b.code, a.sets, b.sets
HAVING count(*) >= 3
