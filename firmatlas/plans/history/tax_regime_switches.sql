WITH flags AS (
    SELECT cnpj_basico, regime, year, month, period, max(flag) AS flag
    FROM (
        SELECT *, 'simples' AS regime, opcao_pelo_simples AS flag FROM tax_regimes
        UNION ALL SELECT *, 'mei', opcao_pelo_mei FROM tax_regimes
    )
    WHERE cnpj_basico IS NOT NULL AND flag IN ('S', 'N')
    GROUP BY ALL
)
SELECT cnpj_basico, regime, year, month, CASE flag WHEN 'S' THEN 'entered' ELSE 'left' END AS direction,
    lag(period) OVER history AS previous_period
FROM flags
WINDOW history AS (PARTITION BY cnpj_basico, regime ORDER BY period)
QUALIFY flag <> lag(flag) OVER history
