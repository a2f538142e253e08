-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per character.
WITH names AS (
    SELECT canonical_ipp, birth_date, string_split(family_name || ' ' || first_given, '') AS letters
    FROM keyed_patients
)
SELECT *
FROM (
    SELECT
        a.canonical_ipp AS ipp_a,
        b.canonical_ipp AS ipp_b,
        a.birth_date,
        CAST(levenshtein(
            array_to_string(
                [chr(list_position(a.letters || b.letters, c)) FOR c IN a.letters], ''
            ),
            array_to_string(
                [chr(list_position(a.letters || b.letters, c)) FOR c IN b.letters], ''
            )
        ) AS INTEGER) AS name_distance
    FROM names a
    JOIN names b ON a.birth_date = b.birth_date AND a.canonical_ipp < b.canonical_ipp
)
WHERE name_distance <= 2
