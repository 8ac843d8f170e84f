SELECT cnpj_basico, razao_social, identificador_socio, nome_do_socio, cpf_cnpj_do_socio, r.descricao AS role,
    data_de_entrada_sociedade, c.descricao AS country, nome_do_representante, s.descricao AS representative_role
FROM partners p
LEFT JOIN month_names USING (cnpj_basico)
LEFT JOIN code_names r
    ON (r.dataset = 'qualificacoes_de_socios' AND r.period = p.period AND r.codigo = qualificacao_do_socio)
LEFT JOIN code_names s
    ON (s.dataset = 'qualificacoes_de_socios' AND s.period = p.period
        AND s.codigo = qualificacao_do_representante_legal)
LEFT JOIN code_names c ON (c.dataset = 'paises' AND c.period = p.period AND c.codigo = pais)
WHERE p.period = 202401
