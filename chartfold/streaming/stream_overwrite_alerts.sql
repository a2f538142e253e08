SELECT
    update_id,
    ipp,
    changed_at,
    family_name,
    lag(update_id) OVER edits AS previous_update_id,
    lag(family_name) OVER edits AS previous_family_name
FROM clean_messages
WHERE NOT deleted
WINDOW edits AS (PARTITION BY ipp ORDER BY changed_at, update_id)
QUALIFY family_name <> previous_family_name AND birth_date <> lag(birth_date) OVER edits
