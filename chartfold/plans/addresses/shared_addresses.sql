SELECT
    street_key,
    postal_code,
    count(*) AS patient_count,
    count(DISTINCT family_name) AS family_count,
    min(canonical_ipp) AS first_ipp
FROM current_address
JOIN street_keys USING (line)
JOIN numbered_patients USING (canonical_ipp)
WHERE postal_code IS NOT NULL
GROUP BY street_key, postal_code
HAVING patient_count > 1
