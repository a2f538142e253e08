SELECT *
FROM latest_opposition
JOIN (
    SELECT canonical_ipp, count(*) AS answer_count FROM clean_answers GROUP BY canonical_ipp
) USING (canonical_ipp)
