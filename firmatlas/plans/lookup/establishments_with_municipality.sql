SELECT e.year, e.month, cnpj, municipio, descricao AS municipio_name
FROM establishments e LEFT JOIN codes m ON (dataset = 'municipios' AND codigo = municipio AND m.period = e.period)
