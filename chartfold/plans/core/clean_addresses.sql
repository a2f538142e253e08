SELECT
    coalesce(m.canonical_ipp, trimmed(a.ipp)) AS canonical_ipp,
    trimmed(ligne_adresse) AS line,
    trimmed(code_postal) AS postal_code,
    titled(ville) AS city,
    titled(pays) AS country,
    parsed(date_debut) AS period_start,
    parsed(date_fin) AS period_end,
    CASE
        WHEN period_end IS NOT NULL OR folded(type_adresse) IN ('ANCIENNE', 'OLD') THEN 'old'
        ELSE 'home'
    END AS address_use
FROM adresses a
LEFT JOIN number_lookup m ON m.ipp = trimmed(a.ipp)
WHERE regexp_full_match(trimmed(a.ipp), '[0-9]+') AND trimmed(ligne_adresse) IS NOT NULL
