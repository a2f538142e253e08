SELECT
    column_name,
    raw_text,
    trimmed(raw_text) AS trimmed,
    folded(raw_text) AS folded,
    titled(raw_text) AS titled,
    count(*) AS row_count
FROM extract_cells
WHERE column_name IN ('nom_naissance', 'nom_usuel', 'ville', 'pays') AND raw_text IS NOT NULL
GROUP BY ALL
