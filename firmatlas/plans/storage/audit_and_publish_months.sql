WITH RECURSIVE sizes AS (
    SELECT dataset, period, count(*) AS size
    FROM (
        SELECT 'estabelecimentos' AS dataset, period FROM establishments
        UNION ALL SELECT 'empresas', period FROM companies
        UNION ALL SELECT 'dados_do_simples', period FROM tax_regimes
        UNION ALL SELECT 'socios', period FROM partners
        UNION ALL SELECT dataset, period FROM codes
    )
    GROUP BY ALL
), dangling AS (
    SELECT period, count(*) AS dangling
    FROM establishments e
    WHERE cnpj_basico IS NOT NULL
            AND NOT EXISTS (FROM companies c WHERE c.period = e.period AND c.cnpj_basico = e.cnpj_basico)
        OR municipio IS NOT NULL
            AND NOT EXISTS (FROM codes c WHERE dataset = 'municipios' AND c.period = e.period AND codigo = municipio)
        OR cnae_fiscal_principal IS NOT NULL AND NOT EXISTS (
            FROM codes c WHERE dataset = 'cnaes' AND c.period = e.period AND codigo = cnae_fiscal_principal
        )
    GROUP BY ALL
), audited AS (
    SELECT period, row_number() OVER (ORDER BY period) AS turn, count(*) AS tables,
        coalesce(max(size) FILTER (dataset = 'estabelecimentos'), 0) AS volume, coalesce(max(dangling), 0) AS dangling
    FROM sizes LEFT JOIN dangling USING (period)
    GROUP BY period
), verdicts (turn, period, failed_check, last_volume) AS (
    SELECT 0::BIGINT, NULL::INT, NULL::VARCHAR, 0::BIGINT
    UNION ALL
    SELECT a.turn, a.period,
        CASE WHEN 10 * volume < 9 * last_volume THEN 'volume' WHEN 5 * dangling > volume THEN 'references'
            WHEN tables < 9 THEN 'complete' END AS failure,
        if(failure IS NULL, volume, last_volume)
    FROM verdicts v JOIN audited a ON a.turn = v.turn + 1
)
SELECT (period // 100)::INT AS year, (period % 100)::INT AS month, dataset, failed_check,
    coalesce(size, 0) AS staged_rows, if(failed_check IS NULL, staged_rows, 0) AS published_rows
FROM verdicts CROSS JOIN stems LEFT JOIN sizes USING (period, dataset)
WHERE turn > 0
