SELECT
    canonical_ipp,
    line,
    postal_code,
    city,
    CASE
        WHEN country <> 'Valdorie' THEN 'foreign'
        WHEN postal_code IS NULL OR city IS NULL THEN 'incomplete'
        WHEN NOT regexp_full_match(postal_code, '[0-9]{5}') THEN 'bad_format'
        WHEN postal_code NOT IN (SELECT code FROM directory_places) THEN 'unknown_code'
        WHEN town IS NULL THEN 'city_mismatch'
        ELSE 'valid'
    END AS verdict
FROM distinct_addresses
LEFT JOIN directory_places ON code = postal_code AND town = city
