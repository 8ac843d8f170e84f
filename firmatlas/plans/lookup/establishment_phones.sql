SELECT year, month, cnpj, telefone FROM establishments
