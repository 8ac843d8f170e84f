SELECT * FROM typed_establishments
