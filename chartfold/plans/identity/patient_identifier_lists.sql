SELECT
    canonical_ipp,
    coalesce(former, []) AS former_ipps,
    CAST(len(former_ipps) AS INTEGER) AS former_count,
    canonical_ipp IN (SELECT ipp FROM clean_patients WHERE ipp = canonical_ipp) AS has_own_record
FROM numbered_patients
LEFT JOIN (
    SELECT canonical_ipp, list(ipp ORDER BY ipp) AS former
    FROM number_lookup
    WHERE ipp <> canonical_ipp
    GROUP BY canonical_ipp
) USING (canonical_ipp)
