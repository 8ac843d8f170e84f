SELECT * FROM manifest SEMI JOIN published USING (year, month)
