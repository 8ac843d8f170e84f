-- Establishments per municipality of one state in one month.
-- Parameters, in order: year, month, state.
WITH numbers AS (
    SELECT
        year,
        month,
        municipio,
        concat_ws('', cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj,
        bool_or(situacao_cadastral = '02') AS active
    FROM estabelecimentos
    WHERE year = ? AND month = ? AND uf = ?
    GROUP BY ALL
),

counts AS (
    SELECT year, month, municipio, count(*) AS establishments, count_if(active) AS active
    FROM numbers
    GROUP BY ALL
)

SELECT counts.municipio, max(municipios.descricao) AS municipio_name, establishments, active
FROM counts
LEFT JOIN municipios
    ON municipios.codigo = counts.municipio
    AND municipios.year = counts.year
    AND municipios.month = counts.month
GROUP BY ALL
