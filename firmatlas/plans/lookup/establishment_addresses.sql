SELECT year, month, cnpj, endereco FROM establishments
