SELECT
    *,
    row_number() OVER (
        ORDER BY
            validity_end_date IS NOT NULL, birth_date IS NULL, family_name IS NULL, ipp DESC,
            family_name, usual_name, birth_date, gender, deceased_date, validity_end_date,
            CAST(to_json(given_names) AS VARCHAR)
    ) AS place
FROM (SELECT *, count(*) AS copies FROM clean_patients GROUP BY ALL)
