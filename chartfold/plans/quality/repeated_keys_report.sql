SELECT
    table_name,
    CAST(
        row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, ipp) AS INTEGER
    ) AS key_rank,
    ipp,
    count(*) AS row_count,
    count(DISTINCT whole_row) AS distinct_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM (
    SELECT 'patients' AS table_name, trimmed(ipp) AS ipp, to_json(t) AS whole_row FROM patients t
    UNION ALL SELECT 'identifiants_ipp', trimmed(ipp), to_json(t) FROM identifiants_ipp t
    UNION ALL SELECT 'adresses', trimmed(ipp), to_json(t) FROM adresses t
    UNION ALL SELECT 'opposition_recherche', trimmed(ipp), to_json(t) FROM opposition_recherche t
)
GROUP BY table_name, ipp
QUALIFY key_rank <= 20 AND row_count > 1
