WITH steps AS (
    SELECT period, lag(period) OVER (ORDER BY period) AS previous FROM (SELECT DISTINCT period FROM establishments)
),
states AS (
    SELECT cnpj, period,
        [situacao_cadastral, nome_fantasia, cnae_fiscal_principal, municipio, cep, logradouro, numero,
            telefone_1] AS state
    FROM establishments
    WHERE cnpj_basico IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, period
        ORDER BY situacao_cadastral DESC, nome_fantasia DESC, cnae_fiscal_principal DESC, municipio DESC, cep DESC,
            logradouro DESC, numero DESC, telefone_1 DESC
    ) = 1
),
later AS (SELECT cnpj, period, state FROM states JOIN steps USING (period) WHERE previous IS NOT NULL),
earlier AS (SELECT cnpj, steps.period, state FROM states JOIN steps ON (previous = states.period))
SELECT period // 100 AS year, period % 100 AS month, cnpj,
    CASE WHEN earlier.state IS NULL THEN 'added' WHEN later.state IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter(
        ['situacao_cadastral', 'nome_fantasia', 'cnae_fiscal_principal', 'municipio', 'cep', 'logradouro', 'numero',
            'telefone_1'],
        lambda name, i: earlier.state IS NOT NULL AND later.state IS NOT NULL
            AND earlier.state[i] IS DISTINCT FROM later.state[i]
    ) AS changed_columns
FROM later FULL JOIN earlier USING (cnpj, period)
WHERE earlier.state IS DISTINCT FROM later.state
