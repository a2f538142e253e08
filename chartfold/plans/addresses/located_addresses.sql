SELECT
    *,
    if(
        regexp_full_match(postal_code, '[0-9]{5}') AND coalesce(country = 'Valdorie', true),
        postal_code[:2],
        'unknown'
    ) AS area
FROM distinct_addresses
