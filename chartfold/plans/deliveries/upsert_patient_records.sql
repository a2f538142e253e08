SELECT *
FROM (
    SELECT *, false AS from_update FROM clean_patients ANTI JOIN last_messages USING (ipp)
    UNION ALL BY NAME
    SELECT
        u.* EXCLUDE (update_id, changed_at, deleted),
        coalesce(m.canonical_ipp, u.ipp) AS canonical_ipp,
        true AS from_update
    FROM last_messages u
    LEFT JOIN number_lookup m ON m.ipp = u.ipp
    WHERE NOT deleted
)
QUALIFY row_number() OVER (
    PARTITION BY canonical_ipp
    ORDER BY
        validity_end_date IS NOT NULL, birth_date IS NULL, family_name IS NULL, ipp DESC,
        family_name, usual_name, birth_date, gender, deceased_date, validity_end_date,
        CAST(to_json(given_names) AS VARCHAR)
) = 1
