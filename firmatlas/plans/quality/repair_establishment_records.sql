WITH digits AS (
    SELECT year, month, cnpj, struct_pack(situacao_cadastral, cnae_fiscal_principal, cep, municipio, uf) AS was,
        regexp_replace(COLUMNS('^(situacao_cadastral|cnae_fiscal_principal|cep|municipio)$'), '\D', '', 'g') AS '\0',
        (SELECT folded FROM folded WHERE text = uf) AS state
    FROM establishments
), padded AS (
    SELECT year, month, cnpj, was, state,
        nullif(if(length(situacao_cadastral) <= 2, lpad(situacao_cadastral, 2, '0'), NULL), '00') AS status,
        nullif(if(length(cnae_fiscal_principal) <= 7, lpad(cnae_fiscal_principal, 7, '0'), NULL), '0000000') AS trade,
        nullif(if(length(cep) <= 8, lpad(cep, 8, '0'), NULL), '00000000') AS postcode,
        nullif(if(length(municipio) <= 4, lpad(municipio, 4, '0'), NULL), '0000') AS town
    FROM digits
), listed AS (
    SELECT DISTINCT year, month, codigo AS town, true AS known FROM codes WHERE dataset = 'municipios'
), usual_towns AS (
    SELECT year, month, postcode, town AS usual_town
    FROM padded JOIN listed USING (year, month, town)
    GROUP BY year, month, postcode, town
    QUALIFY row_number() OVER (PARTITION BY year, month, postcode ORDER BY count(DISTINCT cnpj) DESC, town) = 1
), placed AS (
    SELECT padded.* REPLACE (if(known, town, coalesce(usual_town, town)) AS town)
    FROM padded LEFT JOIN listed USING (year, month, town) LEFT JOIN usual_towns USING (year, month, postcode)
), usual_states AS (
    SELECT year, month, town, state AS usual_state
    FROM placed JOIN listed USING (year, month, town)
    WHERE state IS NOT NULL
    GROUP BY year, month, town, state
    QUALIFY row_number() OVER (PARTITION BY year, month, town ORDER BY count(DISTINCT cnpj) DESC, state) = 1
)
SELECT year, month, cnpj, status AS situacao_cadastral, trade AS cnae_fiscal_principal, postcode AS cep,
    town AS municipio, coalesce(usual_state, state) AS uf,
    list_where(
        ['situacao_cadastral', 'cnae_fiscal_principal', 'cep', 'municipio', 'uf'],
        [
            status IS DISTINCT FROM was.situacao_cadastral, trade IS DISTINCT FROM was.cnae_fiscal_principal,
            postcode IS DISTINCT FROM was.cep, town IS DISTINCT FROM was.municipio, uf IS DISTINCT FROM was.uf
        ]
    ) AS repaired
FROM placed LEFT JOIN usual_states USING (year, month, town)
