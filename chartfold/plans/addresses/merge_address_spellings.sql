SELECT
    canonical_ipp,
    street_key,
    postal_code,
    first(a.line ORDER BY period_start DESC NULLS LAST, a.line) AS line,
    count(DISTINCT a.line) AS spelling_count,
    count(*) AS row_count,
    min(period_start) AS first_start,
    max(period_start) AS last_start
FROM clean_addresses a
JOIN street_keys s ON s.line = a.line
GROUP BY canonical_ipp, street_key, postal_code
