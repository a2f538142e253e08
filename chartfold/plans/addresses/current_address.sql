SELECT
    p.canonical_ipp,
    line,
    postal_code,
    city,
    country,
    period_start,
    coalesce(a.area, 'unknown') AS area,
    count(line) OVER (PARTITION BY p.canonical_ipp) AS open_addresses
FROM numbered_patients p
LEFT JOIN located_addresses a
    ON a.canonical_ipp = p.canonical_ipp
    AND address_use = 'home'
    AND coalesce(period_start <= DATE '2026-01-01', true)
QUALIFY row_number() OVER (
    PARTITION BY p.canonical_ipp ORDER BY period_start DESC NULLS LAST, line, postal_code, city
) = 1
