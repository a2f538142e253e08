-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per character.
WITH invalid AS (
    SELECT postal_code, city, count(*) AS address_count
    FROM validate_addresses
    WHERE verdict NOT IN ('valid', 'foreign')
    GROUP BY ALL
),
by_code AS (
    SELECT code, city, any_value(town) AS town
    FROM (
        SELECT *, string_split(folded(city), '') AS a, string_split(folded(town), '') AS b
        FROM invalid
        JOIN directory_places ON code = postal_code
    )
    WHERE city IS NULL OR levenshtein(
        array_to_string([chr(list_position(a || b, c)) FOR c IN a], ''),
        array_to_string([chr(list_position(a || b, c)) FOR c IN b], '')
    ) <= 2
    GROUP BY code, city
    HAVING count(*) = 1
),
by_city AS (
    SELECT any_value(code) AS code, town FROM directory_places GROUP BY town HAVING count(*) = 1
)
SELECT
    i.*,
    CASE
        WHEN c.code IS NOT NULL THEN 'by_code' WHEN t.code IS NOT NULL THEN 'by_city' ELSE 'none'
    END AS repair,
    coalesce(c.code, t.code) AS new_postal_code,
    coalesce(c.town, t.town) AS new_city
FROM invalid i
LEFT JOIN by_code c ON c.code = i.postal_code AND c.city IS NOT DISTINCT FROM i.city
LEFT JOIN by_city t ON t.town = i.city
