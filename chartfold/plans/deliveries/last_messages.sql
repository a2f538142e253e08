SELECT *
FROM clean_messages
QUALIFY row_number() OVER (PARTITION BY ipp ORDER BY changed_at DESC, update_id DESC) = 1
