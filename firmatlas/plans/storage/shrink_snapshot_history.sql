WITH contents AS (
    SELECT 'estabelecimentos' AS dataset, year * 100 + month AS period,
        list_value(UNPACK(COLUMNS(* EXCLUDE (year, month))::VARCHAR)) AS fields
    FROM typed_establishments
    UNION ALL
    SELECT 'empresas', year * 100 + month, list_value(UNPACK(COLUMNS(* EXCLUDE (year, month))::VARCHAR))
    FROM (
        SELECT * REPLACE (
            if(capital_social_da_empresa = 0, 0, capital_social_da_empresa) AS capital_social_da_empresa
        )
        FROM typed_companies
    )
    UNION ALL
    SELECT 'dados_do_simples', year * 100 + month, list_value(UNPACK(COLUMNS(* EXCLUDE (year, month))::VARCHAR))
    FROM typed_tax_regimes
    UNION ALL
    SELECT 'socios', year * 100 + month, list_value(UNPACK(COLUMNS(* EXCLUDE (year, month))::VARCHAR))
    FROM typed_partners
), bags AS (
    SELECT dataset, period, fields, count(*) AS copies, dense_rank() OVER (PARTITION BY dataset ORDER BY period) AS turn
    FROM contents
    GROUP BY dataset, period, fields
), compared AS (
    SELECT dataset, turn, fields, own.period, coalesce(own.copies, 0) AS here, coalesce(next.copies, 0) AS there
    FROM bags own
    FULL JOIN (SELECT dataset, turn - 1 AS turn, fields, copies FROM bags) next USING (dataset, turn, fields)
    WHERE turn > 0
)
SELECT dataset, (max(period) // 100)::INT AS year, (max(period) % 100)::INT AS month,
    sum(greatest(here - there, 0))::BIGINT AS rows_to_add, sum(greatest(there - here, 0))::BIGINT AS rows_to_remove,
    sum(here)::BIGINT AS row_count, count(period) AS distinct_rows,
    sum(here * list_count(fields))::BIGINT AS filled_values
FROM compared
GROUP BY dataset, turn
