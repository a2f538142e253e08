SELECT DISTINCT *
FROM (
    SELECT
        canonical_ipp,
        unnest([
            if(canonical_ipp IS NULL, 'no_id', NULL),
            if(family_name IS NULL, 'no_family_name', NULL),
            if(
                len(given_names) = 0 OR list_count(given_names) < len(given_names),
                'empty_given',
                NULL
            ),
            if(birth_date > DATE '2026-01-01', 'future_birth', NULL),
            if(deceased_date < birth_date, 'death_before_birth', NULL),
            if(
                line IS NOT NULL AND period_start IS NULL AND period_end IS NULL,
                'empty_period',
                NULL
            ),
            if(period_end < period_start, 'reversed_period', NULL)
        ]) AS issue
    FROM best_patient_record
    LEFT JOIN distinct_addresses USING (canonical_ipp)
)
WHERE issue IS NOT NULL
