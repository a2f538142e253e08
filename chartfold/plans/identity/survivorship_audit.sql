SELECT
    r.canonical_ipp,
    CAST(rank() OVER (PARTITION BY r.canonical_ipp ORDER BY place) AS INTEGER) AS record_rank,
    r.ipp,
    copies,
    CASE
        WHEN record_rank = 1 THEN NULL
        WHEN (r.validity_end_date IS NULL) <> (w.validity_end_date IS NULL) THEN 'validity_end'
        WHEN (r.birth_date IS NULL) <> (w.birth_date IS NULL) THEN 'birth_date'
        WHEN (r.family_name IS NULL) <> (w.family_name IS NULL) THEN 'family_name'
        WHEN r.ipp <> w.ipp THEN 'ipp'
        ELSE 'tie_break'
    END AS lost_on
FROM ranked_records r
JOIN numbered_patients w ON w.canonical_ipp = r.canonical_ipp
QUALIFY count(*) OVER (PARTITION BY r.canonical_ipp) > 1
