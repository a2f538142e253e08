SELECT d.canonical_ipp, collection_date, line, postal_code, city, period_start
FROM (
    SELECT DISTINCT canonical_ipp, collection_date
    FROM clean_answers
    WHERE canonical_ipp IS NOT NULL AND collection_date IS NOT NULL
) d
LEFT JOIN clean_addresses a
    ON a.canonical_ipp = d.canonical_ipp
    AND collection_date BETWEEN period_start AND coalesce(period_end, DATE '9999-12-31')
QUALIFY row_number() OVER (
    PARTITION BY d.canonical_ipp, collection_date ORDER BY period_start DESC, line, postal_code, city
) = 1
