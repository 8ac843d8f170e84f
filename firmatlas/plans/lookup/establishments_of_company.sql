SELECT * FROM typed_establishments WHERE cnpj_basico = '00000001'
