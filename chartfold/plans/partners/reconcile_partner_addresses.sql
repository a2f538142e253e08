WITH reported AS (
    SELECT
        canonical_ipp,
        partner,
        folded(entry ->> '$.line[0]') AS line,
        trimmed(entry ->> 'postalCode') AS postal_code,
        parsed(entry ->> '$.period.start') AS start
    FROM (
        SELECT canonical_ipp, k.partner, unnest(json_extract(document, '$.address[*]')) AS entry
        FROM link_partner_documents k
        JOIN partner_lines USING (line_id)
        WHERE canonical_ipp IS NOT NULL
    )
)
SELECT
    r.canonical_ipp,
    r.line,
    r.postal_code,
    count(DISTINCT partner) AS partner_count,
    max(start) AS latest_start,
    count(a.line) > 0 AS already_known
FROM reported r
LEFT JOIN distinct_addresses a
    ON a.canonical_ipp = r.canonical_ipp
    AND folded(a.line) = r.line
    AND a.postal_code IS NOT DISTINCT FROM r.postal_code
WHERE r.line IS NOT NULL
GROUP BY ALL
