WITH spells AS (
    SELECT cnpj_basico, period, 'simples' AS regime, data_de_opcao_pelo_simples AS entry,
        data_de_exclusao_do_simples AS exit
    FROM tax_regimes
    UNION ALL SELECT cnpj_basico, period, 'mei', data_de_opcao_pelo_mei, data_de_exclusao_do_mei FROM tax_regimes
)
SELECT regime, calendar_year::INT AS calendar_year,
    count(DISTINCT cnpj_basico) FILTER (
        entry <= make_date(calendar_year, 12, 31) AND (exit IS NULL OR exit > make_date(calendar_year, 12, 31))
    ) AS members,
    count(DISTINCT cnpj_basico) FILTER (year(entry) = calendar_year) AS entries,
    count(DISTINCT cnpj_basico) FILTER (year(exit) = calendar_year) AS exits
FROM (SELECT * FROM (VALUES ('simples'), ('mei')) AS regimes (regime), range(2007, 2024) AS years (calendar_year))
LEFT JOIN (SELECT * FROM spells WHERE period = 202401 AND entry IS NOT NULL) USING (regime)
GROUP BY ALL
