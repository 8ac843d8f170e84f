SELECT * FROM typed_companies
ANTI JOIN (SELECT year, month FROM text_companies ANTI JOIN amounts ON text = capital_social_da_empresa
           WHERE capital_social_da_empresa IS NOT NULL) USING (year, month)
