SELECT *
FROM clean_answers
QUALIFY row_number() OVER (
    PARTITION BY canonical_ipp
    ORDER BY research_opposition IS NULL, collection_date DESC NULLS LAST, research_opposition DESC
) = 1
