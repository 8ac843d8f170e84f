WITH RECURSIVE walks (cnpj_basico, distance, unfit) AS (
    SELECT cnpj_basico, 0, cnpj_basico
    FROM month_establishments WHERE identificador_matriz_filial = '1' AND situacao_cadastral = '04'
    UNION
    SELECT neighbour, distance + 1, unfit FROM walks JOIN month_ties ON (company = cnpj_basico) WHERE distance < 3
)
SELECT cnpj_basico, distance, unfit AS nearest_unfit FROM walks
QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY distance, unfit) = 1
