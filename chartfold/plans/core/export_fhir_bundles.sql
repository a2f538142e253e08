SELECT
    bundle_no,
    CAST(count(*) AS INTEGER) AS entry_count,
    min(canonical_ipp) AS first_ipp,
    max(canonical_ipp) AS last_ipp,
    '{"resourceType":"Bundle","type":"transaction","entry":[' || string_agg(
        '{"resource":' || patient_json
        || ',"request":{"method":"PUT","url":"Patient/' || canonical_ipp || '"}}',
        ',' ORDER BY canonical_ipp
    ) || ']}' AS bundle_json
FROM (
    SELECT *, (row_number() OVER (ORDER BY canonical_ipp) - 1) // 500 + 1 AS bundle_no
    FROM patient_documents
    WHERE regexp_full_match(canonical_ipp, '[A-Za-z0-9.-]{1,64}')
)
GROUP BY bundle_no
