SELECT
    p.canonical_ipp,
    CAST(CASE WHEN line IS NULL THEN 0 ELSE row_number() OVER (
        PARTITION BY p.canonical_ipp ORDER BY period_start DESC NULLS LAST, line, postal_code, city
    ) END AS INTEGER) AS address_no,
    validity_end_date IS NULL OR validity_end_date >= DATE '2026-01-01' AS active,
    gender,
    birth_date,
    family_name,
    CASE WHEN usual_name <> family_name THEN usual_name END AS usual_name,
    research_opposition,
    address_use,
    line,
    city,
    postal_code,
    period_start,
    period_end
FROM best_patient_record p
LEFT JOIN distinct_addresses a ON a.canonical_ipp = p.canonical_ipp
LEFT JOIN latest_opposition o ON o.canonical_ipp = p.canonical_ipp
