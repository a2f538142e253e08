SELECT *
FROM clean_addresses
QUALIFY row_number() OVER (
    PARTITION BY canonical_ipp, line, postal_code, city
    ORDER BY period_start DESC NULLS LAST, period_end DESC NULLS FIRST, address_use, country
) = 1
