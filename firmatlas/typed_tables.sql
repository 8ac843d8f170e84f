-- Views over the raw tables that the jobs' SQL statements share. DuckDB dialect.
WITH RECURSIVE
-- The spellings that stand for "no value".
missing AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS words
),

-- Every field as text, with missing values as null.
text_establishments AS (
    SELECT CASE WHEN NOT list_contains(words, COLUMNS(* EXCLUDE (year, month, words)))
                THEN COLUMNS(* EXCLUDE (year, month, words)) END AS '\0', year, month
    FROM estabelecimentos, missing
),
text_companies AS (
    SELECT CASE WHEN NOT list_contains(words, COLUMNS(* EXCLUDE (year, month, words)))
                THEN COLUMNS(* EXCLUDE (year, month, words)) END AS '\0', year, month
    FROM empresas, missing
),
text_tax_regimes AS (
    SELECT CASE WHEN NOT list_contains(words, COLUMNS(* EXCLUDE (year, month, words)))
                THEN COLUMNS(* EXCLUDE (year, month, words)) END AS '\0', year, month
    FROM dados_do_simples, missing
),
text_partners AS (
    SELECT CASE WHEN NOT list_contains(words, COLUMNS(* EXCLUDE (year, month, words)))
                THEN COLUMNS(* EXCLUDE (year, month, words)) END AS '\0', year, month
    FROM socios, missing
),
codes AS (
    SELECT dataset, year, month, year * 100 + month AS period,
           CASE WHEN NOT list_contains(words, codigo) THEN codigo END AS codigo,
           CASE WHEN NOT list_contains(words, descricao) THEN descricao END AS descricao
    FROM (
        SELECT 'cnaes' AS dataset, * FROM cnaes
        UNION ALL SELECT 'municipios', * FROM municipios
        UNION ALL SELECT 'naturezas_juridicas', * FROM naturezas_juridicas
        UNION ALL SELECT 'qualificacoes_de_socios', * FROM qualificacoes_de_socios
        UNION ALL SELECT 'paises', * FROM paises
    ), missing
),
code_names AS (
    SELECT dataset, period, codigo, max(descricao) AS descricao FROM codes WHERE codigo IS NOT NULL GROUP BY ALL
),

-- Every field of the four large tables as a row of its own.
cells AS (
    SELECT 'estabelecimentos' AS dataset, * FROM estabelecimentos
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (year, month))))
    UNION ALL SELECT 'empresas', * FROM empresas
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (year, month))))
    UNION ALL SELECT 'dados_do_simples', * FROM dados_do_simples
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (year, month))))
    UNION ALL SELECT 'socios', * FROM socios
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (year, month))))
),

-- The texts that are dates, amounts or have a folded form, each with its reading.
days AS (
    SELECT strftime(day, '%Y%m%d') AS text, day::DATE AS day
    FROM generate_series(TIMESTAMP '1677-09-22', TIMESTAMP '2262-04-11', INTERVAL 1 DAY) AS calendar (day)
),
amounts AS (
    SELECT DISTINCT capital_social_da_empresa AS text, try_cast(replace(text, ',', '.') AS DOUBLE) AS amount
    FROM empresas
    WHERE regexp_full_match(capital_social_da_empresa, '[+-]?[0-9]+([.,][0-9]+)?')
),
folded AS (
    SELECT text, nullif(trim(upper(regexp_replace(
        translate(text, 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüý',
                        'AAAAAACEEEEIIIINOOOOOUUUUYAAAAAACEEEEIIIINOOOOOUUUUY'),
        '[^A-Za-z0-9]+', ' ', 'g'))), '') AS folded
    FROM (
        SELECT razao_social AS text FROM text_companies
        UNION SELECT unnest([nome_do_socio, nome_do_representante]) FROM text_partners
        UNION SELECT unnest([nome_fantasia, logradouro, numero, uf]) FROM text_establishments
    )
),

typed_establishments AS (
    SELECT * REPLACE (
        (SELECT day FROM days WHERE text = data_situacao_cadastral) AS data_situacao_cadastral,
        (SELECT day FROM days WHERE text = data_inicio_atividade) AS data_inicio_atividade,
        (SELECT day FROM days WHERE text = data_da_situacao_especial) AS data_da_situacao_especial
    )
    FROM text_establishments
),
typed_companies AS (
    SELECT * REPLACE ((SELECT amount FROM amounts WHERE text = capital_social_da_empresa) AS capital_social_da_empresa)
    FROM text_companies
),
typed_tax_regimes AS (
    SELECT * REPLACE (
        (SELECT day FROM days WHERE text = data_de_opcao_pelo_simples) AS data_de_opcao_pelo_simples,
        (SELECT day FROM days WHERE text = data_de_exclusao_do_simples) AS data_de_exclusao_do_simples,
        (SELECT day FROM days WHERE text = data_de_opcao_pelo_mei) AS data_de_opcao_pelo_mei,
        (SELECT day FROM days WHERE text = data_de_exclusao_do_mei) AS data_de_exclusao_do_mei
    )
    FROM text_tax_regimes
),
typed_partners AS (
    SELECT * REPLACE ((SELECT day FROM days WHERE text = data_de_entrada_sociedade) AS data_de_entrada_sociedade)
    FROM text_partners
),

-- The typed tables with the values derived from one row, among them the official status and size labels.
establishments AS (
    SELECT *, year * 100 + month AS period, concat(cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj,
        CASE situacao_cadastral WHEN '01' THEN 'Nula' WHEN '02' THEN 'Ativa' WHEN '03' THEN 'Suspensa'
            WHEN '04' THEN 'Inapta' WHEN '08' THEN 'Baixada' END AS situacao,
        concat(logradouro, ' ', numero, ' ', complemento) AS endereco,
        concat(ddd_1, ' ', telefone_1) AS telefone,
        left(cnae_fiscal_principal, 2) AS division,
        cep || '|' || (SELECT folded FROM folded WHERE text = logradouro)
            || '|' || (SELECT folded FROM folded WHERE text = numero) AS address,
        list_filter([cnae_fiscal_principal], lambda code: code IS NOT NULL) || list_filter(
            list_transform(string_split(coalesce(cnae_fiscal_secundario, ''), ','), lambda item: trim(item, ' ')),
            lambda item: item <> ''
        ) AS activities
    FROM typed_establishments
),
companies AS (
    SELECT *, year * 100 + month AS period,
        CASE porte_da_empresa WHEN '00' THEN 'Não informado' WHEN '01' THEN 'Micro empresa'
            WHEN '03' THEN 'Empresa de pequeno porte' WHEN '05' THEN 'Demais' END AS porte
    FROM typed_companies
),
tax_regimes AS (SELECT *, year * 100 + month AS period FROM typed_tax_regimes),
partners AS (
    SELECT *, year * 100 + month AS period, (SELECT folded FROM folded WHERE text = nome_do_socio) AS partner_name
    FROM typed_partners
),

-- The month that jobs take by default, without the rows that lack a company key.
month_establishments AS (SELECT * FROM establishments WHERE period = 202401 AND cnpj_basico IS NOT NULL),
month_active AS (SELECT * FROM month_establishments WHERE situacao_cadastral = '02'),
month_companies AS (SELECT * FROM companies WHERE period = 202401 AND cnpj_basico IS NOT NULL),
month_names AS (SELECT cnpj_basico, max(razao_social) AS razao_social FROM month_companies GROUP BY ALL),
month_partners AS (SELECT * FROM partners WHERE period = 202401 AND cnpj_basico IS NOT NULL),
month_persons AS (
    SELECT partner_name, cpf_cnpj_do_socio AS partner_number, cnpj_basico, min(data_de_entrada_sociedade) AS entry
    FROM month_partners
    WHERE identificador_socio = '2' AND partner_name IS NOT NULL AND cpf_cnpj_do_socio IS NOT NULL
    GROUP BY ALL
),
month_links AS (
    SELECT DISTINCT left(cpf_cnpj_do_socio, 8) AS owner, cnpj_basico AS owned
    FROM month_partners
    WHERE identificador_socio = '1' AND length(cpf_cnpj_do_socio) = 14
),
month_ties AS (
    SELECT a.cnpj_basico AS company, b.cnpj_basico AS neighbour
    FROM month_persons a JOIN month_persons b USING (partner_name, partner_number)
    UNION SELECT owner, owned FROM month_links
    UNION SELECT owned, owner FROM month_links
),

-- Company profiles and enriched establishments, matched within each month or across all of them.
profiles AS (
    SELECT c.year, c.month, c.cnpj_basico AS base_cnpj, razao_social, porte, descricao, opcao_pelo_simples,
        opcao_pelo_mei,
        row_number() OVER (
            PARTITION BY c.period, c.cnpj_basico
            ORDER BY razao_social, porte, descricao, opcao_pelo_simples, opcao_pelo_mei
        ) AS num
    FROM companies c
    LEFT JOIN tax_regimes t ON (t.cnpj_basico = c.cnpj_basico AND t.period = c.period)
    LEFT JOIN codes f ON (f.dataset = 'naturezas_juridicas' AND f.codigo = natureza_juridica AND f.period = c.period)
),
any_month_profiles AS (
    SELECT c.cnpj_basico AS base_cnpj, razao_social, porte, descricao, opcao_pelo_simples, opcao_pelo_mei,
        row_number() OVER (
            PARTITION BY c.cnpj_basico ORDER BY razao_social, porte, descricao, opcao_pelo_simples, opcao_pelo_mei
        ) AS num
    FROM companies c
    LEFT JOIN tax_regimes t ON (t.cnpj_basico = c.cnpj_basico)
    LEFT JOIN codes f ON (f.dataset = 'naturezas_juridicas' AND f.codigo = natureza_juridica)
),
enriched AS (
    SELECT e.year, e.month, cnpj_basico, cnpj, nome_fantasia, situacao, data_situacao_cadastral, endereco, cep, uf,
        telefone,
        m.descricao AS municipio, a.descricao AS cnae, p.* EXCLUDE (year, month)
    FROM establishments e
    LEFT JOIN profiles p ON (base_cnpj = cnpj_basico AND p.year = e.year AND p.month = e.month)
    LEFT JOIN codes m ON (m.dataset = 'municipios' AND m.codigo = e.municipio AND m.period = e.period)
    LEFT JOIN codes a ON (a.dataset = 'cnaes' AND a.codigo = cnae_fiscal_principal AND a.period = e.period)
),

-- Archive names with their datasets, the load log, and users' requests.
stems (stem, dataset, first_name) AS (
    VALUES ('Estabelecimentos', 'estabelecimentos', 'Estabelecimentos0'), ('Empresas', 'empresas', 'Empresas0'),
           ('Simples', 'dados_do_simples', 'Simples'), ('Socios', 'socios', 'Socios0'), ('Cnaes', 'cnaes', 'Cnaes'),
           ('Municipios', 'municipios', 'Municipios'), ('Naturezas', 'naturezas_juridicas', 'Naturezas'),
           ('Qualificacoes', 'qualificacoes_de_socios', 'Qualificacoes'), ('Paises', 'paises', 'Paises')
),
dataset_archives AS (SELECT a.*, dataset FROM source_archives a JOIN stems ON stem = rtrim(archive_name, '0123456789')),
log_entries AS (
    SELECT DISTINCT entry_id, logged_at, year, month, archive_name, event, http_status, seconds FROM load_log
),
published AS (
    SELECT year, month FROM log_entries WHERE event = 'probe'
    QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY logged_at DESC, entry_id DESC) = 1
        AND http_status IN (200, 301)
),
manifest AS (
    SELECT year, month, archive_name, dataset,
        printf('https://registry.example/dados/%d-%02d/%s.zip', year, month, archive_name) AS url,
        (year, month, archive_name) IN (SELECT (year, month, archive_name) FROM source_archives) AS listed
    FROM (
        SELECT year, month, first_name AS archive_name, dataset
        FROM (SELECT year, month FROM load_log UNION SELECT year, month FROM source_archives), stems
        UNION SELECT year, month, archive_name, dataset FROM dataset_archives
    )
),
requests AS (
    SELECT DISTINCT request_id, requested_at, cnpj_basico,
        CASE WHEN regexp_full_match(year, ' *[+-]?[0-9]{1,9} *') THEN try_cast(year AS INT) END AS year,
        CASE WHEN regexp_full_match(month, ' *[+-]?[0-9]{1,9} *') THEN try_cast(month AS INT) END AS month
    FROM lookup_requests
)
