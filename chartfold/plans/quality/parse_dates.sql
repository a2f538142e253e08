SELECT
    column_name,
    raw_text,
    parsed_date,
    CASE raw_text
        WHEN strftime(parsed_date, '%Y-%m-%d') THEN 'yyyy-MM-dd'
        WHEN strftime(parsed_date, '%d/%m/%Y') THEN 'dd/MM/yyyy'
        WHEN strftime(parsed_date, '%d-%m-%Y') THEN 'dd-MM-yyyy'
        WHEN strftime(parsed_date, '%Y/%m/%d') THEN 'yyyy/MM/dd'
    END AS layout,
    count(*) AS row_count
FROM (SELECT *, parsed(raw_text) AS parsed_date FROM extract_cells)
WHERE starts_with(column_name, 'date_') AND raw_text IS NOT NULL
GROUP BY ALL
