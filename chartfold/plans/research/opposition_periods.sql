WITH days AS (
    SELECT canonical_ipp, collection_date, bool_or(research_opposition) AS flag
    FROM clean_answers
    WHERE canonical_ipp IS NOT NULL
        AND research_opposition IS NOT NULL
        AND collection_date IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY canonical_ipp ORDER BY collection_date)
        - row_number() OVER (PARTITION BY canonical_ipp, flag ORDER BY collection_date) AS run
    FROM days
)
SELECT
    canonical_ipp,
    min(collection_date) AS valid_from,
    lead(min(collection_date)) OVER (
        PARTITION BY canonical_ipp ORDER BY min(collection_date)
    ) AS valid_to,
    flag AS research_opposition,
    count(*) AS answer_days
FROM runs
GROUP BY canonical_ipp, flag, run
