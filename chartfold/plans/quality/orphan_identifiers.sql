SELECT
    canonical_ipp,
    count(*) FILTER (table_name = 'identifiants_ipp') AS register_rows,
    count(*) FILTER (table_name = 'adresses') AS address_rows,
    count(*) FILTER (table_name = 'opposition_recherche') AS answer_rows,
    coalesce(any_value(research_opposition), false) AS lost_objection
FROM (
    SELECT table_name, coalesce(m.canonical_ipp, number) AS canonical_ipp
    FROM extract_cells
    LEFT JOIN number_lookup m ON m.ipp = number
    WHERE column_name = 'ipp' AND number IS NOT NULL
)
LEFT JOIN latest_opposition USING (canonical_ipp)
GROUP BY canonical_ipp
HAVING NOT bool_or(table_name = 'patients')
