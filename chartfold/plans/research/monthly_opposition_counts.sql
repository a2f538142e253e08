SELECT
    month_end,
    count(*) FILTER (research_opposition AND coalesce(valid_to > month_end, true)) AS opposed,
    count(*) FILTER (
        NOT research_opposition AND coalesce(valid_to > month_end, true)
    ) AS not_opposed,
    count(*) FILTER (research_opposition AND last_day(valid_from) = month_end) AS new_objections
FROM (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2005-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) months (month)
)
LEFT JOIN (
    SELECT * FROM opposition_periods SEMI JOIN numbered_patients USING (canonical_ipp)
) ON valid_from <= month_end
GROUP BY month_end
