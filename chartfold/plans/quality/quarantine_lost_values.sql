SELECT *
FROM (
    SELECT
        table_name,
        number AS ipp,
        column_name,
        raw_text,
        CASE
            WHEN trimmed(raw_text) IS NULL THEN
                CASE column_name WHEN 'ipp' THEN 'no_number' WHEN 'ligne_adresse' THEN 'no_line' END
            WHEN table_name = 'adresses' AND column_name = 'ipp' THEN
                if(regexp_full_match(number, '[0-9]+'), NULL, 'number_not_digits')
            WHEN starts_with(column_name, 'date_') THEN if(parsed(raw_text) IS NULL, 'bad_date', NULL)
            WHEN column_name = 'prenoms' THEN
                if(given_list(raw_text) IS NULL, 'bad_given_names', NULL)
            WHEN column_name = 'opposition' THEN
                if(flag_of(raw_text) IS NULL, 'unclear_answer', NULL)
        END AS reason
    FROM extract_cells
)
WHERE reason IS NOT NULL
