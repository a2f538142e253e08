-- Walk one link at a time until the path ends or steps on a number that it has already passed.
WITH RECURSIVE walk (ipp, tip, passed) AS (
    SELECT ipp, ipp, CAST([] AS VARCHAR[]) FROM number_lookup
    UNION ALL
    SELECT w.ipp, m.canonical_ipp, list_append(passed, tip)
    FROM walk w
    JOIN number_lookup m ON m.ipp = tip
    WHERE m.canonical_ipp <> m.ipp AND NOT list_contains(passed, tip)
)
SELECT
    ipp,
    if(list_contains(passed, tip), list_min(passed[list_position(passed, tip):]), tip) AS root_ipp,
    CAST(if(list_contains(passed, tip), NULL, len(passed)) AS INTEGER) AS hops,
    CASE
        WHEN len(passed) = 0 THEN 'own'
        WHEN tip = ipp THEN 'on_cycle'
        WHEN list_contains(passed, tip) THEN 'into_cycle'
        ELSE 'resolved'
    END AS outcome
FROM walk
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY ipp)
