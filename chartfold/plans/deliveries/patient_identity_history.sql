WITH states AS (
    SELECT
        ipp,
        changed_at,
        update_id,
        deleted,
        if(deleted, NULL, family_name) AS family_name,
        if(deleted, NULL, birth_date) AS birth_date,
        if(deleted, NULL, gender) AS gender
    FROM clean_messages
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ipp ORDER BY changed_at, update_id) AS place,
        place - row_number() OVER (
            PARTITION BY ipp, deleted, family_name, birth_date, gender
            ORDER BY changed_at, update_id
        ) AS run
    FROM states
)
SELECT
    ipp,
    CAST(row_number() OVER history AS INTEGER) AS version_no,
    deleted,
    family_name,
    birth_date,
    gender,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER history AS valid_to,
    count(*) AS message_count
FROM runs
GROUP BY ipp, deleted, family_name, birth_date, gender, run
WINDOW history AS (PARTITION BY ipp ORDER BY min(place))
