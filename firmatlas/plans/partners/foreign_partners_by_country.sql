WITH foreigners AS (SELECT * FROM partners WHERE identificador_socio = '3' AND cnpj_basico IS NOT NULL),
capitals AS (SELECT period, cnpj_basico, max(capital_social_da_empresa) AS capital FROM companies GROUP BY ALL),
totals AS (
    SELECT period, pais, count(*) AS companies, sum(capital) AS total_capital,
        (SELECT max(c.period) FROM codes c WHERE dataset = 'paises' AND c.period <= f.period) AS list_period
    FROM (SELECT DISTINCT period, pais, cnpj_basico FROM foreigners) f LEFT JOIN capitals USING (period, cnpj_basico)
    GROUP BY f.period, pais
)
SELECT t.period // 100 AS year, t.period % 100 AS month, pais, descricao AS country,
    (SELECT count(DISTINCT partner_name)
        FROM foreigners f WHERE f.period = t.period AND f.pais IS NOT DISTINCT FROM t.pais)
        AS partners,
    companies, total_capital
FROM totals t LEFT JOIN code_names n ON (dataset = 'paises' AND n.period = list_period AND codigo = pais)
