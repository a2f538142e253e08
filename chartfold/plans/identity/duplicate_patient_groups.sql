SELECT
    canonical_ipp,
    min(canonical_ipp) OVER same_key AS group_id,
    count(*) OVER same_key AS group_size
FROM keyed_patients
WINDOW same_key AS (PARTITION BY family_name, first_given, birth_date)
QUALIFY group_size > 1
