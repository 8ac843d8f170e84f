SELECT * FROM typed_establishments WHERE year = 2024 AND month = 1
