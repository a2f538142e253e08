SELECT line_id, partner, received_at, status, if(status = 'ok', body, NULL) AS document
FROM (
    SELECT
        *,
        try_cast(json_text AS JSON) AS body,
        CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN (body ->> 'resourceType') IS DISTINCT FROM 'Patient' THEN 'not_patient'
            WHEN (body ->> 'id') IS NULL THEN 'no_id'
            ELSE 'ok'
        END AS status
    FROM partner_documents
)
