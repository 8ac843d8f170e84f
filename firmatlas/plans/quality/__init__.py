"""Data quality checks on the source data: volumes, values, keys and referential integrity."""
