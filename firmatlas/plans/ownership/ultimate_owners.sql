WITH RECURSIVE links AS (SELECT * FROM month_links WHERE owner <> owned),
chains (cnpj_basico, top_owner, depth) USING KEY (cnpj_basico, top_owner) AS (
    SELECT owned, owner, 1 FROM links WHERE owner NOT IN (SELECT owned FROM links)
    UNION ALL
    SELECT DISTINCT owned, chains.top_owner, chains.depth + 1
    FROM chains JOIN links ON (owner = chains.cnpj_basico)
    ANTI JOIN recurring.chains known ON (known.cnpj_basico = owned AND known.top_owner = chains.top_owner)
)
SELECT chains.*, razao_social AS owner_name FROM chains LEFT JOIN month_names ON (month_names.cnpj_basico = top_owner)
