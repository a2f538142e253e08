WITH tidied AS (
    SELECT
        *,
        regexp_replace(raw_text, '^[\s\v]+|[\s\v]+$', '', 'g') AS unpadded,
        regexp_replace(unpadded, '[ T]\d\d:\d\d(:\d\d)?$', '') AS day_only,
        array_to_string([
            CASE WHEN regexp_full_match(part, '\d') THEN '0' || part ELSE part END
            FOR part IN regexp_extract_all(day_only, '\d+|\D+')
        ], '') AS filled
    FROM parse_dates
    WHERE parsed_date IS NULL AND trimmed(raw_text) IS NOT NULL
),
read AS (
    SELECT
        *,
        parsed(unpadded) AS padding,
        parsed(day_only) AS time_of_day,
        parsed(filled) AS single_digit,
        CASE WHEN regexp_full_match(filled, '\d\d\.\d\d\.\d{4}|\d{4}\.\d\d\.\d\d|\d{8}') THEN
            CASE WHEN filled[3] = '.' THEN try_strptime(filled, '%d.%m.%Y')
            ELSE try_strptime(replace(filled, '.', ''), '%Y%m%d') END
        END AS other_layout,
        CASE WHEN regexp_full_match(filled, '\d\d/\d\d/\d{4}')
            THEN try_strptime(filled, '%m/%d/%Y')
        END AS month_first
    FROM tidied
)
SELECT
    column_name,
    raw_text,
    CAST(coalesce(single_digit, other_layout, month_first) AS DATE) AS recovered_date,
    CASE
        WHEN padding IS NOT NULL THEN 'padding'
        WHEN time_of_day IS NOT NULL THEN 'time_of_day'
        WHEN single_digit IS NOT NULL THEN 'single_digit'
        WHEN other_layout IS NOT NULL THEN 'other_layout'
        WHEN month_first IS NOT NULL THEN 'month_first'
        ELSE 'none'
    END AS repair,
    row_count
FROM read
