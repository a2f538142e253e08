WITH newest AS (
    SELECT d.*
    FROM read_partner_documents d
    JOIN partner_lines l ON l.line_id = d.line_id
    WHERE d.status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY d.partner, doc_id ORDER BY received_at DESC, d.line_id DESC
    ) = 1
)
SELECT
    partner,
    doc_id,
    line_id,
    CASE
        WHEN p.canonical_ipp IS NOT NULL THEN 'identifier'
        WHEN count(k.canonical_ipp) = 1 THEN 'traits'
        WHEN count(k.canonical_ipp) > 1 THEN 'ambiguous'
        ELSE 'none'
    END AS link_kind,
    if(link_kind = 'traits', min(k.canonical_ipp), p.canonical_ipp) AS canonical_ipp
FROM newest d
LEFT JOIN number_lookup m ON m.ipp = trimmed(d.ipp)
LEFT JOIN numbered_patients p ON p.canonical_ipp = coalesce(m.canonical_ipp, trimmed(d.ipp))
LEFT JOIN keyed_patients k
    ON k.family_name = folded(d.family)
    AND k.first_given = folded(d.first_given)
    AND k.birth_date = parsed(d.birth_text)
GROUP BY partner, doc_id, line_id, p.canonical_ipp
