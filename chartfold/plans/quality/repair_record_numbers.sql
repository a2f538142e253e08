WITH numbers AS (
    SELECT
        number,
        regexp_replace(number, '[\s\v\x{A0}]|\.0$', '', 'g') AS tidied,
        count(*) AS row_count,
        bool_or(table_name = 'identifiants_ipp') AS registered
    FROM extract_cells
    WHERE column_name = 'ipp'
    GROUP BY number
)
SELECT
    stray.number AS ipp,
    whole.number AS proposed_ipp,
    CASE
        WHEN length(stray.tidied) < length(whole.number) THEN 'lost_zeros'
        WHEN stray.number LIKE '%.0' THEN 'decimal_point'
        ELSE 'white_space'
    END AS damage,
    stray.row_count
FROM numbers stray
JOIN numbers whole ON ltrim(stray.tidied, '0') = nullif(ltrim(whole.number, '0'), '')
WHERE whole.registered AND whole.number = whole.tidied AND NOT stray.registered
QUALIFY count(*) OVER (PARTITION BY stray.number) = 1
    AND length(stray.tidied) <= length(whole.number)
