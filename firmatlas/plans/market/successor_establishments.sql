SELECT closed.cnpj AS closed_cnpj, closed.data_situacao_cadastral AS closed_on, opened.cnpj AS successor_cnpj,
    opened.data_inicio_atividade AS opened_on, (opened_on - closed_on)::INT AS gap_days
FROM month_establishments closed
JOIN month_establishments opened ON (opened.address = closed.address AND opened.cnpj_basico <> closed.cnpj_basico)
WHERE closed.situacao_cadastral = '08' AND gap_days BETWEEN 0 AND 180
QUALIFY row_number() OVER (PARTITION BY closed_cnpj, closed_on ORDER BY opened_on, successor_cnpj) = 1
