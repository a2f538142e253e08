SELECT
    line,
    coalesce(array_to_string([
        CASE word
            WHEN 'R' THEN 'RUE' WHEN 'AV' THEN 'AVENUE' WHEN 'BD' THEN 'BOULEVARD'
            WHEN 'CHEM' THEN 'CHEMIN' WHEN 'ALL' THEN 'ALLEE' WHEN 'IMP' THEN 'IMPASSE'
            WHEN 'PL' THEN 'PLACE' WHEN 'RTE' THEN 'ROUTE' ELSE word
        END
        FOR word IN string_split(translate(folded(line), '.,-', '   '), ' ') IF word <> ''
    ], ' '), '') AS street_key
FROM (SELECT DISTINCT line FROM clean_addresses)
