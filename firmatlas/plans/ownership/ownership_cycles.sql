WITH RECURSIVE reach (owner, owned) AS (
    SELECT * FROM month_links
    UNION SELECT reach.owner, next.owned FROM reach JOIN month_links next ON (next.owner = reach.owned)
)
SELECT there.owner AS cnpj_basico, min(there.owned) AS circle_id, count(*) AS circle_size,
    there.owner IN (SELECT owner FROM month_links WHERE owner = owned) AS owns_itself
FROM reach there JOIN reach back ON (back.owner = there.owned AND back.owned = there.owner)
GROUP BY there.owner
