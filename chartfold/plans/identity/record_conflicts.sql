SELECT
    canonical_ipp,
    count(*) AS record_count,
    count(DISTINCT ipp) AS number_count,
    count(DISTINCT family_name) AS family_names,
    count(DISTINCT birth_date) AS birth_dates,
    count(DISTINCT nullif(gender, 'unknown')) AS genders,
    count(DISTINCT deceased_date) AS death_dates
FROM clean_patients
WHERE canonical_ipp IS NOT NULL
GROUP BY canonical_ipp
HAVING greatest(family_names, birth_dates, genders, death_dates) > 1
