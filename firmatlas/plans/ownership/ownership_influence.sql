WITH RECURSIVE links AS (SELECT *, count(*) OVER (PARTITION BY owned) AS owners FROM month_links WHERE owner <> owned),
nodes AS (SELECT node, count(*) OVER () AS n FROM (SELECT owner AS node FROM links UNION SELECT owned FROM links)),
scores (iteration, node, score) AS (
    SELECT 0, node, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, node, 0.15 / n + 0.85 * (
        coalesce((
            SELECT sum(s.score / owners) FROM scores s JOIN links ON (owned = s.node) WHERE owner = nodes.node
        ), 0)
        + coalesce((SELECT sum(s.score) FROM scores s WHERE s.node NOT IN (SELECT owned FROM links)), 0) / n
    )
    FROM scores JOIN nodes USING (node)
    WHERE iteration < 20
)
SELECT node AS cnpj_basico, score, (SELECT count(*) FROM links WHERE owner = node) AS owned_companies
FROM scores WHERE iteration = 20
