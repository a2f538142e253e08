WITH RECURSIVE ties AS (
    SELECT ipp AS a, principal AS b FROM register_entries WHERE retiring AND ipp IS NOT NULL
    UNION SELECT canonical_ipp, group_id FROM duplicate_patient_groups
),
both_ways AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
numbers AS (
    SELECT ipp FROM clean_patients UNION SELECT ipp FROM register_entries UNION SELECT b FROM ties
),
reach (ipp, other) AS (
    SELECT ipp, ipp FROM numbers WHERE ipp IS NOT NULL
    UNION SELECT ipp, b FROM reach JOIN both_ways ON a = other
)
SELECT ipp, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ipp
