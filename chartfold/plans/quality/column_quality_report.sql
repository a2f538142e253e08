SELECT
    table_name,
    column_name,
    count(cell) AS row_count,
    count(cell) - count(raw_text) AS null_count,
    count(raw_text) - count(trimmed(raw_text)) AS blank_count,
    count(*) FILTER (raw_text <> trimmed(raw_text)) AS padded_count,
    count(DISTINCT trimmed(raw_text)) AS distinct_count,
    CAST(max(length(raw_text)) AS INTEGER) AS max_length,
    count(trimmed(raw_text)) - CASE
        WHEN starts_with(column_name, 'date_') THEN count(parsed(raw_text))
        WHEN column_name = 'prenoms' THEN count(*) FILTER (
            CASE WHEN json_valid(raw_text) THEN json_type(raw_text) = 'ARRAY' END
        )
    END AS unreadable_count
FROM information_schema.columns
LEFT JOIN (SELECT *, true AS cell FROM extract_cells) USING (table_name, column_name)
WHERE table_name IN ('patients', 'identifiants_ipp', 'adresses', 'opposition_recherche')
GROUP BY table_name, column_name
