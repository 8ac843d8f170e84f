"""Default snapshot month and company for job parameters."""

YEAR = 2024
MONTH = 1
COMPANY = "00000001"
