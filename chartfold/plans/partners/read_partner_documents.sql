SELECT
    line_id,
    partner,
    status,
    document ->> 'id' AS doc_id,
    ours ->> 'value' AS ipp,
    official ->> 'family' AS family,
    official ->> '$.given[0]' AS first_given,
    document ->> 'gender' AS gender,
    document ->> 'birthDate' AS birth_text,
    if(json_type(document, 'active') = 'BOOLEAN', (document ->> 'active') = 'true', NULL) AS active,
    CAST(
        if(status = 'ok', coalesce(json_array_length(document, 'address'), 0), NULL) AS INTEGER
    ) AS address_count
FROM (
    SELECT
        *,
        [
            entry FOR entry IN json_extract(document, '$.identifier[*]')
            IF (entry ->> 'system') = 'https://hospital.example/identifiers/ipp'
        ][1] AS ours,
        [
            entry FOR entry IN json_extract(document, '$.name[*]') IF (entry ->> 'use') = 'official'
        ][1] AS official
    FROM partner_lines
)
