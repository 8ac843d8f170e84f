SELECT year, month, cnpj_basico, cnpj_ordem, cnpj_dv, cnpj FROM establishments
