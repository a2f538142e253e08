SELECT
    coalesce(m.canonical_ipp, trimmed(o.ipp)) AS canonical_ipp,
    flag_of(opposition) AS research_opposition,
    parsed(date_recueil) AS collection_date
FROM opposition_recherche o
LEFT JOIN number_lookup m ON m.ipp = trimmed(o.ipp)
