-- The checks that a staged month must pass before it is published. A message starts with its check's name.

-- A delivery that lacks shards shows as a drop against the latest published month.
SELECT assert_true(
    10 * staged >= 9 * coalesce(published, 0),
    format_string('volume: %d establishment rows, under 90%% of the %d last published', staged, published)
)
FROM (
    SELECT count(*) AS staged, (
        SELECT max_by(row_count, year * 100 + month)
        FROM (SELECT year, month, count(*) AS row_count FROM published_estabelecimentos GROUP BY year, month)
    ) AS published
    FROM staged_estabelecimentos
);

-- Lookups would answer with gaps if many establishments named a company or code that the month lacks.
WITH combinations AS (
    SELECT cnpj_basico, municipio, cnae_fiscal_principal, count(*) AS row_count
    FROM staged_estabelecimentos
    GROUP BY ALL
), by_company AS (
    -- Summing up by company before it is matched keeps a large chain from filling one task.
    SELECT cnpj_basico, sum(row_count) AS row_count, sum(if(
        municipio IS NOT NULL AND places.codigo IS NULL
            OR cnae_fiscal_principal IS NOT NULL AND activities.codigo IS NULL,
        row_count,
        0
    )) AS with_unknown_code
    FROM combinations
    LEFT JOIN (SELECT DISTINCT codigo FROM staged_municipios) AS places ON places.codigo = municipio
    LEFT JOIN (SELECT DISTINCT codigo FROM staged_cnaes) AS activities ON activities.codigo = cnae_fiscal_principal
    GROUP BY cnpj_basico
), totals AS (
    SELECT sum(row_count) AS total,
        sum(if(cnpj_basico IS NOT NULL AND company IS NULL, row_count, with_unknown_code)) AS dangling
    FROM by_company
    LEFT JOIN (SELECT DISTINCT cnpj_basico AS company FROM staged_empresas) ON company = cnpj_basico
)
SELECT assert_true(
    coalesce(5 * dangling <= total, true),
    format_string('references: %d of %d establishment rows name an unknown company or code', dangling, total)
)
FROM totals;

-- Each of the nine tables must have arrived.
SELECT assert_true(
    count(*) = 9,
    concat('complete: only these tables have rows: ', array_join(sort_array(collect_list(name)), ', '))
)
FROM (
    (SELECT 'estabelecimentos' AS name FROM staged_estabelecimentos LIMIT 1)
    UNION ALL (SELECT 'empresas' FROM staged_empresas LIMIT 1)
    UNION ALL (SELECT 'dados_do_simples' FROM staged_dados_do_simples LIMIT 1)
    UNION ALL (SELECT 'socios' FROM staged_socios LIMIT 1)
    UNION ALL (SELECT 'cnaes' FROM staged_cnaes LIMIT 1)
    UNION ALL (SELECT 'municipios' FROM staged_municipios LIMIT 1)
    UNION ALL (SELECT 'naturezas_juridicas' FROM staged_naturezas_juridicas LIMIT 1)
    UNION ALL (SELECT 'qualificacoes_de_socios' FROM staged_qualificacoes_de_socios LIMIT 1)
    UNION ALL (SELECT 'paises' FROM staged_paises LIMIT 1)
);
