WITH known AS (
    SELECT
        canonical_ipp,
        place,
        family_name,
        usual_name,
        if(list_count(given_names) > 0, given_names, NULL) AS given_names,
        birth_date,
        nullif(gender, 'unknown') AS gender,
        deceased_date,
        place = min(place) OVER (PARTITION BY canonical_ipp) AS top
    FROM ranked_records
    WHERE canonical_ipp IS NOT NULL
)
SELECT
    canonical_ipp,
    arg_min(k.family_name, place) AS family_name,
    arg_min(k.usual_name, place) AS usual_name,
    arg_min(k.given_names, place) AS given_names,
    arg_min(k.birth_date, place) AS birth_date,
    coalesce(arg_min(k.gender, place), 'unknown') AS gender,
    arg_min(k.deceased_date, place) AS deceased_date,
    CAST(list_count([
        1 FOR in_top IN [
            bool_or(top) FILTER (k.family_name IS NOT NULL),
            bool_or(top) FILTER (k.usual_name IS NOT NULL),
            bool_or(top) FILTER (k.given_names IS NOT NULL),
            bool_or(top) FILTER (k.birth_date IS NOT NULL),
            bool_or(top) FILTER (k.gender IS NOT NULL),
            bool_or(top) FILTER (k.deceased_date IS NOT NULL)
        ] IF NOT in_top
    ]) AS INTEGER) AS filled_fields
FROM known k
GROUP BY canonical_ipp
