WITH counts AS (
    SELECT municipio, division, count(DISTINCT cnpj) AS establishments
    FROM month_active WHERE municipio IS NOT NULL AND division IS NOT NULL GROUP BY ALL
)
SELECT *, establishments / sum(establishments) OVER (PARTITION BY municipio) AS local_share,
    sum(establishments) OVER (PARTITION BY division) / sum(establishments) OVER () AS national_share,
    local_share / national_share AS location_quotient
FROM counts
