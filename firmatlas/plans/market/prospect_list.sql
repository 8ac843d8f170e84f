SELECT cnpj, razao_social, nome_fantasia, telefone, correio_eletronico AS email
FROM month_active LEFT JOIN month_names USING (cnpj_basico)
WHERE uf = 'SP' AND coalesce(telefone_1, correio_eletronico) IS NOT NULL
    AND len(list_filter(activities, lambda code: starts_with(code, '56'))) > 0
QUALIFY row_number() OVER (
    PARTITION BY cnpj ORDER BY telefone DESC, email DESC, nome_fantasia DESC, cnpj_basico DESC
) = 1
