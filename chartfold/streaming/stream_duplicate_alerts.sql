SELECT
    update_id,
    coalesce(m.canonical_ipp, u.ipp) AS canonical_ipp,
    count(*) AS match_count,
    min(k.canonical_ipp) AS first_match
FROM clean_messages u
LEFT JOIN number_lookup m ON m.ipp = u.ipp
JOIN keyed_patients k
    ON k.family_name = u.family_name
    AND k.first_given = folded(u.given_names[1])
    AND k.birth_date = u.birth_date
WHERE NOT deleted AND k.canonical_ipp <> coalesce(m.canonical_ipp, u.ipp)
GROUP BY ALL
