SELECT
    column_name,
    code,
    mapped_to,
    coalesce(mapped_to IN ('unknown', 'kept', 'home'), true) AS by_default,
    count(*) AS row_count,
    count(DISTINCT raw_text) AS spelling_count
FROM (
    SELECT
        column_name,
        raw_text,
        folded(raw_text) AS code,
        CASE column_name
            WHEN 'sexe' THEN gender_of(raw_text)
            WHEN 'opposition' THEN CAST(flag_of(raw_text) AS VARCHAR)
            WHEN 'statut' THEN if(code = 'DEPRECIE', 'retired', 'kept')
            ELSE if(code IN ('ANCIENNE', 'OLD'), 'old', 'home')
        END AS mapped_to
    FROM extract_cells
    WHERE column_name IN ('sexe', 'statut', 'type_adresse', 'opposition')
)
GROUP BY ALL
