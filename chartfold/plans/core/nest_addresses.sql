SELECT
    canonical_ipp,
    list(
        {
            'use': address_use,
            'line': [line],
            'city': city,
            'postalCode': postal_code,
            'country': country,
            'period': {
                'start': CAST(period_start AS VARCHAR), 'end': CAST(period_end AS VARCHAR)
            }
        }
        ORDER BY period_start DESC NULLS LAST, line, postal_code, city
    ) AS address
FROM distinct_addresses
GROUP BY canonical_ipp
