SELECT
    ipp,
    coalesce(
        first(principal ORDER BY entered_on DESC NULLS LAST, principal) FILTER (retiring), ipp
    ) AS canonical_ipp
FROM register_entries
GROUP BY ipp
