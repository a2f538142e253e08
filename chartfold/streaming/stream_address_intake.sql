SELECT d.*, count(*) AS seen_count
FROM distinct_addresses d
JOIN clean_addresses a
    ON a.canonical_ipp = d.canonical_ipp
    AND a.line = d.line
    AND a.postal_code IS NOT DISTINCT FROM d.postal_code
    AND a.city IS NOT DISTINCT FROM d.city
GROUP BY ALL
