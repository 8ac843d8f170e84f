-- Each distinct way in which a person was delivered as a partner, with its first and last period.
SELECT cnpj_basico, identificador_socio, nome_do_socio, cpf_cnpj_do_socio, pais, faixa_etaria,
    min(period) AS first_period, max(period) AS last_period
FROM partners
WHERE cnpj_basico IS NOT NULL AND identificador_socio IN ('2', '3')
GROUP BY ALL
